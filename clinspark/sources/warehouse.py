"""Warehouse tables: stored results, bucketed copies and key/value outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store a query result as a new table; fails if the table exists."""
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def table_layout(spark, name: str) -> dict:
    """Format, location and bucketing of a catalog table."""
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    buckets = info.get("Num Buckets")
    columns = info.get("Bucket Columns", "")
    return {
        "provider": info.get("Provider", "parquet"),
        "location": info.get("Location"),
        "buckets": int(buckets) if buckets else None,
        "bucket_columns": [c.strip(" `") for c in columns.strip("[]").split(",") if c.strip(" `")],
    }


def replace_table_rows(df: DataFrame, name: str, location_root: str | None = None) -> DataFrame:
    """Replace all rows of an existing table, keeping its format and bucketing.

    The rows are written to a new folder (next to the table's current one
    unless ``location_root`` is given) with the table's layout, and the table
    is then pointed at it; earlier files are left in place, so readers see
    either the old or the new rows and nothing is deleted.
    """
    import uuid

    spark = df.sparkSession
    layout = table_layout(spark, name)
    root = (location_root or layout["location"].rstrip("/").rsplit("/", 1)[0]).rstrip("/")
    target = f"{root}/{name.split('.')[-1]}-v{uuid.uuid4().hex[:12]}"
    columns = [f.name for f in spark.table(name).schema.fields]
    rows = df.select(*columns)
    if layout["buckets"]:
        rows = _gathered(rows, layout["bucket_columns"], layout["buckets"])
    writer = rows.write.format(layout["provider"]).option("path", target)
    if layout["buckets"]:
        writer = writer.bucketBy(layout["buckets"], *layout["bucket_columns"])
    staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    writer.saveAsTable(staging)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.sql(f"DROP TABLE {staging}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _gathered(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``df`` dealt bucket by bucket to as many tasks as its measured size needs.

    Adaptive execution gives a task about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: it
    splits a large bucket among several tasks and lets one task write several small buckets.
    """
    return df.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(buckets))).hint("rebalance", "_bucket").drop("_bucket")


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int = 10,
                   file_format: str = "orc") -> DataFrame:
    """Create a columnar table bucketed by ``key``, or replace the rows of an existing one.

    Not partitioned and not sorted. Two tables bucketed the same way on a
    join key are joined without an exchange on either side. One shuffle before
    the write gives files of about the advised size, whatever the input's size.
    Rewriting an existing table keeps its layout (see ``replace_table_rows``).
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return replace_table_rows(df, name)
    _gathered(df, [key], buckets).write.format(file_format).bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace all rows of an existing table, keeping its layout (bucketing, format)."""
    return replace_table_rows(df, name)


def write_key_value(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` text lines to a new folder ``path``."""
    (df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
       .write.mode(mode).text(path))


def table_exists(spark, name: str) -> bool:
    """True when the catalog has the table."""
    return spark.catalog.tableExists(name)


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    A ``max_by`` aggregation, which combines partially before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


KEY_PART = "key_part"


def merge_into(df: DataFrame, name: str, keys: list[str], order: list[str], location_root: str, parts: int = 16) -> DataFrame:
    """Merge rows into a keyed table: matching keys are updated, new keys inserted.

    Per key the row with the greatest ``order`` wins, among the table's row
    and the incoming ones, so merging the same rows again, or any split of
    them in any order, gives the same table, with one row per key.

    The table is partitioned by a hash of the key into ``parts`` (fixed when it is created). Only partitions
    that incoming keys fall into are rewritten: to a new folder below ``location_root``, to which the
    partition is then pointed. Readers see the old or the new version of a partition, never half of one.
    Returns the table without its partition column.
    """
    import uuid

    spark, columns = df.sparkSession, df.columns
    if not table_exists(spark, name):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({schema}, {KEY_PART} int) USING parquet PARTITIONED BY ({KEY_PART}) "
                  f"LOCATION '{location_root.rstrip('/')}/table' TBLPROPERTIES ('key_parts' = '{parts}')")
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('key_parts')").first()["value"])
    updates = latest_by_key(df, keys, order).withColumn(KEY_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).persist()
    try:
        touched = [r[0] for r in updates.select(KEY_PART).distinct().collect()]
        if touched:
            target = f"{location_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
            current = spark.table(name).where(F.col(KEY_PART).isin(touched)).select(*columns, KEY_PART)
            merged = latest_by_key(current.unionByName(updates.select(*columns, KEY_PART)), [*keys, KEY_PART], order)
            merged.repartition(KEY_PART).write.partitionBy(KEY_PART).parquet(target)
            known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
            for part in touched:
                place = f"PARTITION ({KEY_PART} = {part})"
                if f"{KEY_PART}={part}" in known:
                    spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{target}/{KEY_PART}={part}'")
                else:
                    spark.sql(f"ALTER TABLE {name} ADD {place} LOCATION '{target}/{KEY_PART}={part}'")
            spark.catalog.refreshTable(name)
    finally:
        updates.unpersist()
    return spark.table(name).select(*columns)
