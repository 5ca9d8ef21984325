"""Watch time per learner and video."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkhouse.operators.spans import span_coverage
from chalkhouse.sources.feeds import COURSE_LEARN
from chalkhouse.sources.records import RecordSource


def watch_time(source: RecordSource) -> DataFrame:
    """Return total seconds played, unique seconds watched and the merged interval count per learner and video."""
    plays = source.records(COURSE_LEARN).filter("0 <= ps AND ps < pe")
    spans = plays.selectExpr("userId AS userid", "videoId AS videoid", "ps", "pe")
    return span_coverage(spans, ["userid", "videoid"], "ps", "pe").withColumnsRenamed(
        {
            "spans": "reports",
            "total": "played_seconds",
            "covered": "covered_seconds",
            "pieces": "stretches",
        }
    )
