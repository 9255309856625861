"""Keyed tables fed by micro-batches: batches are appended, and merged by key when read.

A streaming aggregation in ``update`` mode gives, per micro-batch, the new row of every key
that changed. Appending costs no more as the table grows. A micro-batch replayed after a
failure gives the same rows under the same batch id, so storing it twice changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from clinspark.sources.warehouse import latest_by_key

BATCH_COLUMN = "batch_id"


def merge_batch(updates: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the table at ``path``."""
    updates.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: for each key, its row in the latest batch that changed it.

    ``schema`` (DDL of the row columns) also gives the empty table when no batch has been written yet.
    """
    columns = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        log = spark.read.schema(columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], columns)
    return latest_by_key(log, keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)
