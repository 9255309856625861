"""One ordered history of events per patient, over all tables that record any."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from clinspark.functions.numeric import floor_div
from clinspark.functions.times import parse_extract_time
from clinspark.operators.vitals import is_alert
from clinspark.session import shared_dir


def _events(rows: DataFrame, event_type: str, time: str | Column, hadm_id: str | Column = "hadm_id") -> DataFrame:
    at = F.col(time) if isinstance(time, str) else time
    stay = F.col(hadm_id) if isinstance(hadm_id, str) else hadm_id
    return rows.select("subject_id", at.alias("event_time"), F.lit(event_type).alias("event_type"), stay.alias("hadm_id"), F.col("row_id").alias("source_row_id"))


def patient_events(pat: DataFrame, adm: DataFrame, icu: DataFrame, chart: DataFrame, transfers: DataFrame, labs: DataFrame) -> DataFrame:
    """Every event with a patient, a record and a time; copies of a record give its events once.

    Columns: ``subject_id``, ``event_time``, ``event_type``, ``hadm_id`` (NULL for a death) and ``source_row_id``.
    """
    parts = [
        _events(adm, "admission", parse_extract_time("admittime")),
        _events(adm, "discharge", parse_extract_time("dischtime")),
        _events(pat, "death", parse_extract_time("dod"), F.lit(None).cast("bigint")),
        _events(icu, "icu_in", "intime"),
        _events(icu, "icu_out", "outtime"),
        _events(transfers.where("eventtype = 'transfer'"), "ward_move", "intime"),
        _events(labs.where("flag = 'abnormal'"), "abnormal_lab", "charttime"),
        _events(chart.where(is_alert()), "vital_alert", "charttime"),
    ]
    known = reduce(DataFrame.unionByName, parts).dropna(subset=["subject_id", "event_time", "source_row_id"])
    return known.dropDuplicates(["event_type", "source_row_id"])


def number_events(events: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Add ``position``, which counts each patient's events from 1 by time, type and record.

    Events are numbered within a patient's week; the number of events in earlier weeks is then added.
    So no task holds the whole history of a patient with very many events. The events are
    stored once in the shared checkpoint folder, as they are read for counting and for numbering.
    """
    shared_dir(events.sparkSession)
    week = floor_div(F.unix_micros("event_time"), F.lit(bucket_days * 86_400_000_000).cast("bigint"))
    stored = events.withColumn("_week", week).checkpoint()
    before = Window.partitionBy("subject_id").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (stored.groupBy("subject_id", "_week").agg(F.count(F.lit(1)).alias("_events"))
               .select("subject_id", "_week", F.coalesce(F.sum("_events").over(before), F.lit(0)).alias("_earlier")))
    within = Window.partitionBy("subject_id", "_week").orderBy("event_time", "event_type", "source_row_id")
    return (stored.join(earlier, ["subject_id", "_week"])
            .withColumn("position", F.col("_earlier") + F.row_number().over(within))
            .select("subject_id", "position", "event_time", "event_type", "hadm_id", "source_row_id"))
