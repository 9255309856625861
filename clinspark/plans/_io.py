"""Shared table access for the ready-to-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.sources.tables import read_table


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named Parquet tables of ``folder``."""
    return [read_table(spark, folder, n) for n in names]
