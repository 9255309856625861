"""Ordered-sequence operators that stay parallel when one entity is very large.

A plain window partitioned by an entity (an ICU stay, a patient) sends the
whole entity to one task. The operators here split each entity's timeline
into fixed time buckets first, work inside (entity, bucket) groups, and then
stitch the bucket results back together. The stitching step only sees a few
summary rows per bucket, so its groups are bounded by the time span of an
entity rather than by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.functions.numeric import floor_div


def gap_episodes(df: DataFrame, keys: list[str], time_col: str, value_col: str,
                 gap_seconds: int = 3600, bucket_seconds: int = 86400) -> DataFrame:
    """Group timed rows into episodes: maximal runs with gaps of at most ``gap_seconds``.

    Returns one row per episode with ``keys``, ``episode_start``,
    ``episode_end``, ``readings`` (rows), ``min_value`` and ``max_value`` of
    ``value_col``. Rows at the same time always share an episode.

    Step 1 finds episode fragments inside each (keys, time bucket) with a
    window; step 2 merges consecutive fragments of a key whose distance is at
    most the gap. Both steps are windows plus aggregations; neither puts all
    rows of one key into a single task.
    """
    t = F.unix_micros(F.col(time_col))
    rows = df.select(*keys, F.col(time_col).alias("_t"), t.alias("_ts"),
                     F.col(value_col).alias("_v"),
                     floor_div(t, F.lit(bucket_seconds * 1_000_000).cast("bigint")).alias("_bucket"))
    w1 = Window.partitionBy(*keys, "_bucket").orderBy("_ts")
    rows = rows.withColumn(
        "_new", F.when(F.lag("_ts").over(w1).isNull()
                       | (F.col("_ts") - F.lag("_ts").over(w1) > gap_seconds * 1_000_000), 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = (rows.groupBy(*keys, "_bucket", "_local")
                     .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"),
                          F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"),
                          F.max("_v").alias("_max")))
    w2 = Window.partitionBy(*keys).orderBy("_first")
    fragments = fragments.withColumn(
        "_new", F.when(F.lag("_last").over(w2).isNull()
                       | (F.col("_first") - F.lag("_last").over(w2) > gap_seconds * 1_000_000), 1).otherwise(0))
    fragments = fragments.withColumn(
        "_episode", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (fragments.groupBy(*keys, "_episode")
                     .agg(F.timestamp_micros(F.min("_first")).alias("episode_start"),
                          F.timestamp_micros(F.max("_last")).alias("episode_end"),
                          F.sum("_n").alias("readings"),
                          F.min("_min").alias("min_value"), F.max("_max").alias("max_value"))
                     .drop("_episode"))


def next_in_sequence(df: DataFrame, keys: list[str], order: list, time_col: str, value_col: str,
                     out_col: str, bucket_seconds: int = 365 * 86400) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the next row of the same key in ``order``.

    ``order`` is a list of ascending sort columns whose first entry is
    ``time_col`` (NULL times sort first). Rows are split into (key, time
    bucket) groups; the next row is found inside the bucket by a window, and
    for the last row of a bucket it is the first row of the key's next
    non-empty bucket, found by a window over those last rows alone.
    """
    t = F.unix_seconds(F.col(time_col))
    bucket = F.coalesce(floor_div(t, F.lit(bucket_seconds).cast("bigint")), F.lit(-(2 ** 62)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = (df.withColumn("_bucket", bucket)
              .withColumn(out_col, F.lead(value_col).over(inside))
              .withColumn("_last", F.lead(F.lit(1)).over(inside).isNull())
              .withColumn("_first_value", F.first(value_col).over(inside)))
    # One row per bucket, its last, still lacks its successor: the first row of the next bucket.
    across = Window.partitionBy(*keys).orderBy("_bucket")
    last = rows.filter("_last").withColumn(out_col, F.lead("_first_value").over(across))
    return rows.filter("NOT _last").unionByName(last).drop("_bucket", "_last", "_first_value")


def hourly_last_values(df: DataFrame, key: str, time_col: str, order_col: str, value_col: str,
                       series: dict[str, Column]) -> DataFrame:
    """A gap-free hourly series per key: the latest value known by the end of each UTC hour.

    ``series`` names the output columns and which rows belong to each; a column's time goes to
    ``<name>_time``. Of rows with equal times the one with the larger ``order_col`` counts.
    Rows are reduced to one per key and hour before any window runs.
    """
    hour = floor_div(F.unix_seconds(F.col(time_col)), F.lit(3600).cast("bigint"))
    reading = F.struct(F.col(time_col).alias("at"), F.col(order_col).alias("o"), F.col(value_col).alias("value"))
    hours = df.groupBy(key, hour.alias("_hour")).agg(*[F.max(F.when(belongs, reading)).alias(name) for name, belongs in series.items()])
    in_order = Window.partitionBy(key).orderBy("_hour")
    known = hours.select(key, "_hour", *[F.last(name, ignorenulls=True).over(in_order).alias(name) for name in series],
                         F.coalesce(F.lead("_hour").over(in_order) - 1, "_hour").alias("_until"))
    filled = known.withColumn("_hour", F.explode(F.sequence("_hour", "_until")))
    columns = [c for name in series for c in (F.col(f"{name}.value").alias(name), F.col(f"{name}.at").alias(f"{name}_time"))]
    return filled.select(key, F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"), *columns)
