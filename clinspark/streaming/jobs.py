"""Structured Streaming jobs over vital-sign messages.

Every job takes a streaming DataFrame of raw messages (``msg_offset``,
``value``, ...), a sink path and a checkpoint folder, and returns the
started ``StreamingQuery``. Exactly-once output comes from the checkpoint
plus sinks that a replayed micro-batch doesn't change: file sinks, or keyed tables
(``sources.changelog``).

Stateful jobs keep their state in the session's state store. Sessions made by
``build_session`` use RocksDB, which holds the state of many keys on executor disks
rather than in memory.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clinspark.functions.times import utc_date, utc_hour_start
from clinspark.operators.vitals import ALERT_RULES, OK_LABEL, POINT_MEASUREMENT, alert_label, is_alert
from clinspark.sources.changelog import merge_batch
from clinspark.sources.warehouse import merge_into
from clinspark.streaming.messages import decode_vitals

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "10 seconds"

# Columns of the keyed tables.
DEDUP_SCHEMA = "row_id bigint, msg_offset bigint, copies bigint"
HOURLY_SCHEMA = ("icustay_id bigint, itemid int, window_start timestamp, readings bigint, alerts bigint, "
                 "min_value double, max_value double")
RISK_SCHEMA = ("icustay_id bigint, subject_id bigint, hadm_id bigint, readings bigint, hr_mean double, hr_min double, "
               "hr_max double, sbp_mean double, sbp_min double, sbp_max double, alert_share double, "
               "risk_probability double, risk_level string")


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def alert_points_from_messages(decoded: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """Alert points of decoded messages: each with item and value gives one point."""
    return (decoded.filter(F.col("itemid").isNotNull() & F.col("valuenum").isNotNull())
                   .select("msg_offset", F.lit(POINT_MEASUREMENT).alias("measurement"), "subject_id",
                           "itemid", "valuenum", alert_label(rules=rules).alias("alert"),
                           F.col("charttime").alias("time")))


def vital_alert_stream(messages: DataFrame, sink: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                       rules=ALERT_RULES) -> StreamingQuery:
    """Decode messages, label alerts and append alert points to ``sink``.

    Every micro-batch (default every 10 seconds) is written once by Spark's file sink, so
    no point is lost or repeated after a restart. Messages without item or value are
    dropped; each micro-batch's progress counts them under ``messages``.
    """
    decoded = decode_vitals(messages)
    lacking = F.col("itemid").isNull() | F.col("valuenum").isNull()
    decoded = decoded.observe("messages", F.count(F.lit(1)).alias("read"), F.count_if(lacking).alias("dropped"))
    writer = (alert_points_from_messages(decoded, rules).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger, available_now).start()


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """Messages that cannot become alert points, with the first failing reason."""
    reason = (F.when(~F.col("readable"), "unreadable")
               .when(F.col("itemid").isNull() | F.col("valuenum").isNull(), "no_item_or_value")
               .when(F.col("charttime").isNull(), "bad_charttime"))
    return decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def vital_message_quarantine(messages: DataFrame, sink: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER,
                             available_now: bool = False) -> StreamingQuery:
    """Set aside failing messages with their reason and raw value (file sink, exactly once)."""
    decoded = decode_vitals(messages.withColumn("raw_value", F.col("value").cast("string")),
                            keep=("msg_offset", "raw_value"))
    out = quarantine_reasons(decoded).select("msg_offset", "reason", "raw_value")
    writer = (out.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger, available_now).start()


def _merge_updates(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, sink, batch_id)
    return write_batch


def vital_message_dedup_stream(messages: DataFrame, sink: str, checkpoint: str,
                               trigger: str | None = DEFAULT_TRIGGER,
                               available_now: bool = False) -> StreamingQuery:
    """First arrival (smallest offset) and number of copies per decoded row_id.

    A streaming aggregation keeps one state row per row_id; each micro-batch
    merges the changed row_ids into the keyed table at ``sink`` (read it
    with ``read_current(spark, sink, ["row_id"], DEDUP_SCHEMA)``).
    """
    decoded = decode_vitals(messages).filter(F.col("row_id").isNotNull())
    agg = decoded.groupBy("row_id").agg(F.min("msg_offset").alias("msg_offset"),
                                        F.count(F.lit(1)).alias("copies"))
    writer = (agg.writeStream.outputMode("update").foreachBatch(_merge_updates(sink))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger, available_now).start()


def vital_alerts_hourly_stream(messages: DataFrame, sink: str, checkpoint: str,
                               trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                               rules=ALERT_RULES, resend_horizon: str | None = None) -> StreamingQuery:
    """Hourly heart rate and blood pressure readings and alerts per ICU stay, by event time.

    Resent messages are removed by row_id (first arrival) and every message
    counts regardless of lateness: windows stay open, so the state keeps one
    row per (stay, item, hour) and, by default, one per seen row_id. When
    resends are known to arrive within ``resend_horizon`` (e.g. "6 hours")
    of the first copy, de-duplication state older than that on the arrival
    clock (``msg_ts``) is dropped instead.
    """
    # A message without row_id can't be matched with a resent one; its offset keeps it apart.
    decoded = (decode_vitals(messages, keep=("msg_offset", "msg_ts"))
               .withColumn("unnamed", F.when(F.col("row_id").isNull(), F.col("msg_offset"))))
    if resend_horizon:
        unique = decoded.withWatermark("msg_ts", resend_horizon).dropDuplicatesWithinWatermark(["row_id", "unnamed"])
    else:
        unique = decoded.dropDuplicates(["row_id", "unnamed"])
    kept = (unique
            .filter(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull()
                    & F.col("itemid").isin([r[0] for r in rules])))
    v = F.col("valuenum")
    agg = (kept.groupBy("icustay_id", "itemid", utc_hour_start("charttime").alias("window_start"))
               .agg(F.count(v).alias("readings"),
                    F.count_if(is_alert(rules=rules)).alias("alerts"),
                    F.min(v).alias("min_value"), F.max(v).alias("max_value")))
    writer = (agg.writeStream.outputMode("update").foreachBatch(_merge_updates(sink))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger, available_now).start()


def latest_vitals_per_stay(messages: DataFrame, table: str, location_root: str, checkpoint: str,
                           trigger: str | None = DEFAULT_TRIGGER,
                           available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` at one row per ICU stay and item, its latest reading, by merging each micro-batch.

    Latest = greatest charttime, then larger row_id, then smaller offset; a
    late message with an older charttime never replaces a newer reading. The table itself is the
    only state, and merging a micro-batch again changes nothing. ``earlier_offset`` is minus the message's offset.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, table, ["icustay_id", "itemid"], ["charttime", "row_id", "earlier_offset"], location_root)

    kept = (decode_vitals(messages).where("icustay_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL")
            .select("icustay_id", "itemid", "charttime", "valuenum", "row_id", (-F.col("msg_offset")).alias("earlier_offset")))
    return _trigger(kept.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger, available_now).start()


ALERT_CHANGE_SCHEMA = ("msg_offset bigint, icustay_id bigint, itemid int, charttime timestamp, valuenum double, alert string, "
                       "previous_change timestamp")


SERIES = ["icustay_id", "itemid"]
NEVER = np.iinfo(np.int64).min


def _changes_of_bucket(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of alert in a bucket of series, a series being one stay's messages of one item; times are microseconds.

    The state has, for each series, the latest time seen, its alert and the time of the last change.
    It stands before the series' new messages as if it were one.
    """
    new = pd.concat(chunks).sort_values("msg_offset")
    *known, known_changes = state.get if state.exists else [[]] * 5
    columns = [np.concatenate([np.array(old, new[name].dtype), new[name]]) for name, old in zip([*SERIES, "charttime", "alert"], known)]
    order = np.lexsort((columns[1], columns[0]))
    stay, item, time, _ = [column[order] for column in columns]
    begins = np.append(True, (stay[1:] != stay[:-1]) | (item[1:] != item[:-1]))
    # Grows with the time in a series, and from each series to the next.
    place = np.cumsum(begins) * len(time) + np.unique(time, return_inverse=True)[1]
    counts = place > np.append(-1, np.maximum.accumulate(place)[:-1])
    order, begins = order[counts], begins[counts]
    stay, item, time, alert = [column[order] for column in columns]

    is_known = order < len(known_changes)
    is_change = ~is_known & (alert != np.where(begins, OK_LABEL, np.roll(alert, 1)))
    changed = np.where(is_change, time, NEVER)
    changed[is_known] = np.array(known_changes, np.int64)[order[is_known]]
    changed = changed[np.maximum.accumulate(np.where(begins | is_change, np.arange(len(order)), 0))]
    state.update(tuple(column[np.append(begins[1:], True)].tolist() for column in (stay, item, time, alert, changed)))
    if is_change.any():
        previous = np.where(begins, NEVER, np.roll(changed, 1))[is_change]
        changes = new.iloc[order[is_change] - len(known_changes)].drop(columns="bucket")
        yield changes.assign(previous_change=pd.arrays.IntegerArray(previous, previous == NEVER))


def vital_alert_changes_stream(messages: DataFrame, sink: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                               available_now: bool = False, rules=ALERT_RULES, buckets: int = 4096) -> StreamingQuery:
    """Append a row to ``sink`` when a vital sign of an ICU stay leaves its limits, and one when it returns.

    Messages count in order of their offset, and only if their charttime is later than all before of the same stay and item; late
    and resent ones are ignored. Stays and items are dealt to ``buckets``, as handing over a group costs far more than the few
    messages most of them have; a checkpoint keeps to the number it began with. The state is one row per bucket. A task holds
    one bucket's readings of one micro-batch, so limit the size of micro-batches where a backlog is large.
    """
    kept = (decode_vitals(messages).where(F.col("itemid").isin([rule[0] for rule in rules]))
            .where("icustay_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL")
            .select("msg_offset", "icustay_id", "itemid", F.unix_micros("charttime").alias("charttime"), "valuenum", alert_label(rules=rules).alias("alert")))
    found = kept.withColumn("bucket", F.pmod(F.xxhash64(*SERIES), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        _changes_of_bucket, "msg_offset bigint, icustay_id bigint, itemid int, charttime bigint, valuenum double, alert string, previous_change bigint",
        "icustay_id array<bigint>, itemid array<int>, charttime array<bigint>, alert array<string>, changed array<bigint>", "append", GroupStateTimeout.NoTimeout)
    rows = found.withColumns({name: F.timestamp_micros(name) for name in ("charttime", "previous_change")})
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger, available_now).start()


ARCHIVE_SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp, value string, arrival_date date"


def archive_topic(messages: DataFrame, sink: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                  available_now: bool = False) -> StreamingQuery:
    """Keep every raw message of a topic exactly once, in files divided by the UTC date of arrival.

    Offsets repeat across the partitions of a topic, so a message is known by ``msg_partition`` and ``msg_offset``
    together. What the archive already has is left out of each micro-batch, so a batch that is replayed, or
    a topic that is delivered again after its checkpoint was lost, adds nothing. Only the archive's days that
    a micro-batch has messages of are looked at.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            days = [r[0] for r in batch.select("arrival_date").distinct().collect()]
            kept = read_archive(batch.sparkSession, sink).where(F.col("arrival_date").isin(days)).select("msg_partition", "msg_offset")
            new = batch.dropDuplicates(["msg_partition", "msg_offset"]).join(kept, ["msg_partition", "msg_offset"], "left_anti")
            new.write.mode("append").partitionBy("arrival_date").parquet(sink)
        finally:
            batch.unpersist()

    rows = messages.select("msg_partition", "msg_offset", "msg_ts", F.col("value").cast("string").alias("value"), utc_date("msg_ts").alias("arrival_date"))
    return _trigger(rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), trigger, available_now).start()


def read_archive(spark: SparkSession, sink: str) -> DataFrame:
    """The messages kept by ``archive_topic``; none before its first micro-batch."""
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ARCHIVE_SCHEMA)


def missing_offsets(archive: DataFrame) -> DataFrame:
    """Gaps between the first and last offset of each topic partition: ``msg_partition``, ``first_missing`` and ``last_missing``.

    Only the edges of gaps are put in order, not all messages.
    """
    offsets = archive.select("msg_partition", "msg_offset").distinct()
    shifted = lambda by: offsets.select("msg_partition", (F.col("msg_offset") + by).alias("msg_offset"))
    before = offsets.join(shifted(-1), ["msg_partition", "msg_offset"], "left_anti").select("msg_partition", "msg_offset", F.lit("before").alias("edge"))
    after = offsets.join(shifted(1), ["msg_partition", "msg_offset"], "left_anti").select("msg_partition", "msg_offset", F.lit("after").alias("edge"))
    # A message without neighbours is the end of one gap and the beginning of the next.
    order = Window.partitionBy("msg_partition").orderBy("msg_offset", "edge")
    edges = before.unionByName(after).withColumn("next", F.lead("msg_offset").over(order))
    return (edges.where("edge = 'before' AND next IS NOT NULL")
            .select("msg_partition", (F.col("msg_offset") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing")))


def buffered(rows, size: int):
    """Group an iterator of rows into lists of at most ``size``."""
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_alert_points(messages: DataFrame, writer, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                       rules=ALERT_RULES, buffer_size: int = 500) -> StreamingQuery:
    """Send alert points to a caller's writer in buffers of ``buffer_size`` points.

    ``writer(points)`` receives a list of Rows; it runs on the executors, once
    per buffer of each partition of each micro-batch, and should use a
    connection opened on the executor. Delivery is at least once: a
    micro-batch replayed after a failure is sent again.
    """
    def send_partition(rows):
        for chunk in buffered(rows, buffer_size):
            writer(chunk)

    def send(batch: DataFrame, batch_id: int) -> None:
        alert_points_from_messages(decode_vitals(batch), rules).foreachPartition(send_partition)

    out = messages.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    return _trigger(out, trigger, available_now).start()


def vital_risk_stream(messages: DataFrame, model, sink: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep a current risk level per ICU stay from streamed vital signs.

    Resent messages are removed by row_id; per-stay features are maintained
    by a streaming aggregation, and each micro-batch scores the stays whose
    features changed with ``model`` (from ``trends.fit_risk_model``) and
    merges them into the keyed table at ``sink``.
    """
    from clinspark.operators import trends

    decoded = decode_vitals(messages).filter(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    feats = trends.vital_rows(decoded).groupBy("icustay_id").agg(*trends.stay_feature_aggregates())

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(trends.score_risk(model, trends.finish_features(batch)), sink, batch_id)

    writer = (feats.writeStream.outputMode("update").foreachBatch(score_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger, available_now).start()
