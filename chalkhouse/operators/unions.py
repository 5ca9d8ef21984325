"""Unions of multiple DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
