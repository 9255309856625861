"""Streaming jobs run over the vital-sign message table until it is drained.

Each function starts its Structured Streaming job on the ``vital_messages``
files of ``folder`` with an available-now trigger, waits for it, and returns
the sink's final contents. Sinks and checkpoints live in a new run folder
below the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinspark.session import fresh_database, run_dir
from clinspark.sources.changelog import read_current
from clinspark.streaming import jobs
from clinspark.streaming.messages import decode_vitals, read_message_stream

log = logging.getLogger(__name__)

MESSAGE_FILE = "vital_messages.parquet"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message table's files as a streaming DataFrame."""
    return read_message_stream(spark, folder, kind="parquet", file_name=MESSAGE_FILE)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def decode_vital_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed measurement rows of every message (batch read of the message table)."""
    msgs = spark.read.parquet(f"{folder.rstrip('/')}/{MESSAGE_FILE}")
    return decode_vitals(msgs).drop("readable")


def vital_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alert points of every message with item and value, appended per micro-batch."""
    run = run_dir(spark, "vital-alert-stream")
    _drain(jobs.vital_alert_stream(message_stream(spark, folder), f"{run}/points", f"{run}/checkpoint",
                                   available_now=True))
    schema = ("msg_offset bigint, measurement string, subject_id bigint, itemid int, valuenum double, "
              "alert string, time timestamp")
    return spark.read.schema(schema).parquet(f"{run}/points").select(
        "msg_offset", "measurement", "subject_id", "itemid", "valuenum", "alert", "time")


def vital_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become alert points, with the first failing reason."""
    run = run_dir(spark, "vital-quarantine")
    _drain(jobs.vital_message_quarantine(message_stream(spark, folder), f"{run}/quarantine",
                                         f"{run}/checkpoint", available_now=True))
    return (spark.read.schema("msg_offset bigint, reason string, raw_value string")
            .parquet(f"{run}/quarantine").select("msg_offset", "reason"))


def vital_message_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest offset and number of copies per decoded row_id."""
    run = run_dir(spark, "vital-dedup")
    _drain(jobs.vital_message_dedup_stream(message_stream(spark, folder), f"{run}/table",
                                           f"{run}/checkpoint", available_now=True))
    return read_current(spark, f"{run}/table", ["row_id"], jobs.DEDUP_SCHEMA)


def vital_alerts_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly heart rate and blood pressure readings and alerts per ICU stay."""
    run = run_dir(spark, "vital-hourly")
    _drain(jobs.vital_alerts_hourly_stream(message_stream(spark, folder), f"{run}/table",
                                           f"{run}/checkpoint", available_now=True))
    return read_current(spark, f"{run}/table", ["icustay_id", "itemid", "window_start"], jobs.HOURLY_SCHEMA)


def latest_vitals_per_stay(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Each ICU stay's latest reading per item, a table merged per micro-batch."""
    run, table = run_dir(spark, "latest-vitals"), f"{database or fresh_database(spark)}.latest_vitals"
    _drain(jobs.latest_vitals_per_stay(message_stream(spark, folder), table, f"{run}/table", f"{run}/checkpoint", available_now=True))
    columns = ["icustay_id", "itemid", "charttime", "valuenum", "row_id"]
    if not spark.catalog.tableExists(table):  # no message has come yet
        return decode_vital_messages(spark, folder).select(*columns).limit(0)
    return spark.table(table).select(*columns)


def vital_alert_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row when an ICU patient's vital sign leaves its limits and one when it returns."""
    run = run_dir(spark, "alert-changes")
    _drain(jobs.vital_alert_changes_stream(message_stream(spark, folder), f"{run}/changes", f"{run}/checkpoint", available_now=True))
    return spark.read.schema(jobs.ALERT_CHANGE_SCHEMA).parquet(f"{run}/changes")


def archived_topic(messages: DataFrame, deliveries: int = 1) -> DataFrame:
    """Archive a message stream, read ``deliveries`` times from its beginning, and log offsets that are missing."""
    spark = messages.sparkSession
    run = run_dir(spark, "topic-archive")
    for number in range(deliveries):
        _drain(jobs.archive_topic(messages, f"{run}/messages", f"{run}/checkpoint-{number}", available_now=True))
    archive = jobs.read_archive(spark, f"{run}/messages")
    gaps = jobs.missing_offsets(archive).groupBy("msg_partition").agg(F.count("*").alias("gaps"), F.sum(F.expr("last_missing - first_missing + 1")).alias("missing"))
    for r in gaps.collect():
        log.warning("topic partition %s lacks %s messages in %s gaps", r["msg_partition"], r["missing"], r["gaps"])
    return archive


def vital_message_publish(spark: SparkSession, folder: str, record_limit: int | None = None) -> DataFrame:
    """Publish every charted row as a JSON message to a new message folder; return the messages."""
    from clinspark.streaming.messages import publish_messages, read_message_folder
    chart = spark.read.parquet(f"{folder.rstrip('/')}/chartevents.parquet")
    target = run_dir(spark, "vital-messages")
    sent = publish_messages(chart, target, record_limit)
    log.info("published %s vital-sign messages to %s", sent, target)
    return read_message_folder(spark, target)
