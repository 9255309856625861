"""Validation reports over the extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.numeric import floor_div
from clinspark.functions.times import micros_between, parse_extract_time, seconds_between, utc_day_number
from clinspark.operators.cohorts import distinct_rows
from clinspark.sources.schemas import TEXT_TIME_COLUMNS


def orphan_diagnoses(dx: DataFrame, adm: DataFrame) -> DataFrame:
    """Diagnosis rows whose hadm_id matches no admission; NULL hadm_id is an orphan too."""
    d = distinct_rows(dx.select("row_id", "subject_id", "hadm_id", "icd9_code"))
    known = adm.select("hadm_id").filter(F.col("hadm_id").isNotNull()).distinct()
    return d.join(known, "hadm_id", "left_anti").select("row_id", "subject_id", "hadm_id", "icd9_code")


def chartevents_flag_check(adm: DataFrame, chart: DataFrame) -> DataFrame:
    """Admission rows whose has_chartevents_data flag disagrees with the charted rows."""
    a = distinct_rows(adm.select("row_id", "hadm_id", "has_chartevents_data"))
    charted = (chart.select("row_id", "hadm_id").filter(F.col("hadm_id").isNotNull())
                    .dropDuplicates(["row_id"])
                    .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("chart_rows")))
    j = a.join(charted, "hadm_id", "left").withColumn("chart_rows", F.coalesce("chart_rows", F.lit(0)).cast("bigint"))
    bad = (((F.col("has_chartevents_data") == 1) & (F.col("chart_rows") == 0))
           | ((F.col("has_chartevents_data") == 0) & (F.col("chart_rows") > 0)))
    return j.filter(bad).select("row_id", "hadm_id", "has_chartevents_data", "chart_rows")


def late_chart_rows(chart: DataFrame, hours: int = 24) -> DataFrame:
    """Measurements stored more than ``hours`` after they were charted."""
    delay = seconds_between("charttime", "storetime")
    # Copies are whole-row duplicates, so filtering before removing them is
    # equivalent and shrinks the de-duplication shuffle to the late rows.
    late = chart.select("row_id", "icustay_id", "charttime", "storetime").filter(
        F.col("charttime").isNotNull() & F.col("storetime").isNotNull()
        & (micros_between("charttime", "storetime") > hours * 3600 * 1000000))
    return distinct_rows(late).withColumn("delay_hours", delay / F.lit(3600.0))


def time_parse_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL and unparsable counts per text time column.

    ``tables`` maps a table name (``patients``, ``admissions``) to its
    DataFrame. Each table is scanned once: all its columns are counted in a
    single global aggregation, and the one-row result is unpivoted.
    """
    parts = []
    for name, df in tables.items():
        cols = TEXT_TIME_COLUMNS[name]
        aggs = []
        for c in cols:
            aggs.append(F.count(c).alias(f"{c}__n"))
            aggs.append(F.count_if(F.col(c).isNotNull() & parse_extract_time(c).isNull()).alias(f"{c}__f"))
        one = df.agg(*aggs)
        stacked = one.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__n").alias("non_null_count"), F.col(f"{c}__f").alias("failed_count"))
            for c in cols])).alias("r")).select("r.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def record_consistency_checks(adm: DataFrame, pat: DataFrame, icu: DataFrame, chart: DataFrame) -> DataFrame:
    """One row per rule and record whose times contradict those of another record or its own.

    Where several records could contradict one, only their extreme times are kept, so
    large tables meet one row per admission, patient or stay. An admission is compared only with
    the patient's admissions that cover some of the same 30 days, so that a patient may have very many.
    """
    month = lambda time: floor_div(utc_day_number(time), F.lit(30))
    a = distinct_rows(adm.select("row_id", "subject_id", "hadm_id", parse_extract_time("admittime").alias("admittime"),
                                 parse_extract_time("dischtime").alias("dischtime")))
    other = a.select(F.col("subject_id").alias("_subject"), F.col("hadm_id").alias("_hadm"),
                     F.col("admittime").alias("_from"), F.col("dischtime").alias("_to")).filter("_from < _to")
    other = other.withColumn("_month", F.explode(F.sequence(month("_from"), month("_to"))))
    overlaps = a.join(other, (F.col("subject_id") == F.col("_subject")) & (month("admittime") == F.col("_month")) & (F.col("hadm_id") != F.col("_hadm"))
                      & (F.col("admittime") >= F.col("_from")) & (F.col("admittime") < F.col("_to")), "left_semi")
    deaths = pat.groupBy("subject_id").agg(F.min(utc_day_number(parse_extract_time("dod"))).alias("_died"))
    late = a.join(deaths, "subject_id").filter(utc_day_number("admittime") > F.col("_died"))
    spans = a.groupBy("hadm_id").agg(F.max("admittime").alias("_from"), F.min("dischtime").alias("_to"))
    stays = icu.join(spans, "hadm_id").filter("intime < _from OR intime > _to")
    units = icu.groupBy("icustay_id").agg(F.max("intime").alias("_from"), F.min("outtime").alias("_to"))
    readings = (chart.select("row_id", "subject_id", "icustay_id", "charttime").join(units, "icustay_id")
                .filter("charttime < _from OR charttime > _to"))
    found = {"discharged_before_admission": a.filter("dischtime < admittime"), "overlapping_admission": overlaps,
             "admitted_after_death": late, "stay_outside_admission": stays, "reading_outside_stay": readings}
    parts = [rows.select(F.lit(rule).alias("rule"), "row_id", "subject_id") for rule, rows in found.items()]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["rule", "row_id"])
