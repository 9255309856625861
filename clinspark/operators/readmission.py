"""Thirty-day readmission labels and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.numeric import rounded_percentage
from clinspark.functions.text import trimmed_code
from clinspark.functions.times import days_between, parse_extract_time
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.sequences import next_in_sequence

READMISSION_DAYS = 30


def next_admission(adm: DataFrame) -> DataFrame:
    """Add ``next_admission_time``: the patient's following admit time, NULL on the last.

    Admissions of a patient are ordered by admit time (NULL first), then
    hadm_id, then row_id. The ordering runs per (patient, year of admission)
    and is stitched across years, so a patient with very many admissions is
    spread over many tasks.
    """
    return next_in_sequence(adm, ["subject_id"], ["admittime", "hadm_id", "row_id"], "admittime",
                            "admittime", "next_admission_time")


def readmission_labels(adm: DataFrame, days: int = READMISSION_DAYS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each distinct admission row 1 when the next admission starts 0..days after discharge.

    ``days_to_next_admit`` is signed and fractional; NULL gaps, overlapping
    stays and last admissions are labelled 0. Columns named in ``keep`` are carried along.
    """
    # Times are parsed before copies are removed: rows of numbers and times need no sorting for that.
    a = next_admission(distinct_rows(adm.select(
        "row_id", "subject_id", "hadm_id", parse_extract_time("admittime").alias("admittime"),
        parse_extract_time("dischtime").alias("dischtime"), *keep)))
    gap = days_between("dischtime", "next_admission_time")
    return (a.withColumn("days_to_next_admit", gap)
             .withColumn("readmission_label",
                         F.when(F.col("days_to_next_admit").between(0, days), 1).otherwise(0))
             .select("row_id", "subject_id", "hadm_id", "next_admission_time", "days_to_next_admit",
                     "readmission_label", *keep))


def readmission_rate_by_admission_type(labels: DataFrame) -> DataFrame:
    """Admissions, readmissions and rate per stored admission type, which ``labels`` must carry."""
    return (labels.groupBy("admission_type")
                  .agg(F.count(F.lit(1)).alias("admissions"),
                       F.sum("readmission_label").cast("bigint").alias("readmissions"))
                  .withColumn("readmission_rate_percentage",
                              rounded_percentage("readmissions", "admissions")))


def readmission_rate_by_diagnosis(labels: DataFrame, dx: DataFrame) -> DataFrame:
    """Distinct admissions, readmissions and rate per trimmed diagnosis code."""
    per_adm = (labels.filter(F.col("hadm_id").isNotNull())
                     .groupBy("hadm_id").agg(F.max("readmission_label").alias("label")))
    codes = (dx.select("hadm_id", trimmed_code("icd9_code").alias("icd9_code"))
               .filter(F.col("icd9_code").isNotNull() & F.col("hadm_id").isNotNull()).distinct())
    return (codes.join(per_adm, "hadm_id", "inner")
                 .groupBy("icd9_code")
                 .agg(F.count(F.lit(1)).alias("admissions"),
                      F.sum("label").cast("bigint").alias("readmissions"))
                 .withColumn("readmission_rate_percentage",
                             rounded_percentage("readmissions", "admissions")))
