"""Orders in which many patients come to their diagnoses."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from clinspark.functions.times import parse_extract_time
from clinspark.session import shared_dir


def frequent_sequences(events: DataFrame, least: int) -> DataFrame:
    """Sequences of two or more codes that at least ``least`` patients have: ``sequence`` (array) and ``patients``.

    ``events`` has ``subject_id``, ``code`` and ``at``. A patient has a sequence if its codes occur at
    ever later times; other codes may lie between. Sequences grow by one code per step. Of each
    patient and sequence only the earliest time at which the sequence is complete is kept, as any code that can follow
    a later end can follow this one. Sequences that too few patients have can't grow into frequent ones and are left.
    """
    shared_dir(events.sparkSession)
    places = events.groupBy("subject_id", "code").agg(F.array_sort(F.collect_set("at")).alias("times"))
    common = places.groupBy("code").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least)
    places = places.join(common, "code", "left_semi").checkpoint()
    reached = places.select("subject_id", F.array("code").alias("sequence"), F.get("times", F.lit(0)).alias("end"))
    found = []
    while True:
        longer = (reached.join(places, "subject_id").where(F.element_at("times", -1) > F.col("end"))
                  .select("subject_id", F.array_append("sequence", F.col("code")).alias("sequence"),
                          F.get(F.filter("times", lambda t: t > F.col("end")), F.lit(0)).alias("end")))
        found.append(longer.groupBy("sequence").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least).checkpoint())
        if found[-1].isEmpty():
            return reduce(DataFrame.unionAll, found)
        reached = longer.join(found[-1], "sequence", "left_semi").checkpoint()


def diagnosis_sequences(adm: DataFrame, dx: DataFrame, min_patients: int = 10, min_share: float = 0.02) -> DataFrame:
    """Diagnoses that many patients get in the same order over their admissions.

    A sequence counts if ``min_patients`` have it and at least ``min_share`` of the patients with codes at two or more
    admission times. Codes of admissions that begin at the same time have no order among them.
    """
    codes = dx.select("hadm_id", F.trim("icd9_code").alias("code")).where("code <> ''").distinct()
    begun = adm.select("subject_id", "hadm_id", parse_extract_time("admittime").alias("at")).dropna().distinct()
    events = begun.join(codes, "hadm_id").select("subject_id", "code", "at")
    returning = events.groupBy("subject_id").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    share = (Decimal(str(min_share)) * returning.count()).to_integral_value(ROUND_CEILING)
    found = frequent_sequences(events.join(returning, "subject_id", "left_semi"), max(min_patients, int(share)))
    return found.select(F.array_join("sequence", ">").alias("sequence"), F.size("sequence").alias("codes"), "patients")
