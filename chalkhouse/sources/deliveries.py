"""Deliveries, the unit of ingestion: one batch of a feed's lines from a single sender."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkhouse.sources.feeds import Feed


class Kind(Enum):
    """How to handle a delivery's records for day and tenant partitions that other deliveries have already loaded."""

    NEW_DAYS = "they are set aside"
    CORRECTION = "they replace them"
    INCREMENT = "they add to them"


@dataclass(frozen=True)
class Delivery:
    """A batch of a feed's ``raw`` rows, uniquely identified by ``source`` and ``fingerprint``."""

    feed: Feed
    raw: DataFrame
    source: str
    fingerprint: str = ""
    kind: Kind = Kind.NEW_DAYS


def listed_deliveries(
    manifest: DataFrame, lines: DataFrame, feed: Feed
) -> dict[int, Delivery]:
    """Return a feed's incremental deliveries by ascending ``delivery_id``, keeping only the first per file name.

    A feed with no files gets one empty delivery, so that loading it still creates a table.
    """
    files = (
        manifest.filter(col("feed") == feed.name)
        .groupBy("file_name")
        .agg(F.min("delivery_id"))
    )
    file_names_by_id = {
        delivery_id: file_name for file_name, delivery_id in files.collect()
    }
    deliveries = {
        delivery_id: Delivery(
            feed,
            lines.filter(col("delivery_id") == delivery_id).drop("delivery_id"),
            source=hashlib.sha256(file_names_by_id[delivery_id].encode()).hexdigest()[
                :24
            ],
            kind=Kind.INCREMENT,
        )
        for delivery_id in sorted(file_names_by_id)
    }
    return deliveries or {
        0: Delivery(
            feed, lines.drop("delivery_id").limit(0), "nothing", kind=Kind.INCREMENT
        )
    }
