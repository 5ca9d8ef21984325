"""Labels for the codes and score ranges that appear in reports."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Registration source names, keyed by the code in the registration feed.
REGISTRATION_SOURCES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
OTHER_SOURCE = "other"

# App names, keyed by the code in the streaming registration message.
APP_NAMES = {"1": "pc", "2": "APP", "3": "other"}

# Boundaries of the score bands.
SCORE_BOUNDARIES = (0, 20, 40, 60, 80, 100)


def _map_code_to_name(code: Column, names: Mapping[str, str]) -> Column:
    return coalesce(*(when(code == key, name) for key, name in names.items()))


def registration_source(code: Column) -> Column:
    """Map a registration source code to its name; ``other`` for unknown codes and null."""
    return coalesce(_map_code_to_name(code, REGISTRATION_SOURCES), lit(OTHER_SOURCE))


def app_name(code: Column) -> Column:
    """Map an app code to its name; null for unknown codes."""
    return _map_code_to_name(code, APP_NAMES)


def score_band(score: Column) -> Column:
    """Bin a score into a band such as ``20-40``. Boundary values fall in the lower band; null if out of range."""
    return coalesce(
        *(
            when(score.between(low, high), f"{low}-{high}")
            for low, high in pairwise(SCORE_BOUNDARIES)
        )
    )
