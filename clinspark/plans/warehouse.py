"""Warehouse jobs: stored reports, typed tables, bucketed copies and merges.

Jobs that store tables take an optional ``database``; without one, a new
database is created below the session's shared folder for the run, so a
"fail if the table exists" store never collides with an earlier run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import cohorts, reports
from clinspark.plans._io import tables
from clinspark.session import fresh_database, run_dir
from clinspark.sources.schemas import TYPED_DDL
from clinspark.sources.warehouse import bucketed_table, materialize, merge_into, replace_table_rows

BUCKETS = 10
# Bucketed copies: source table -> bucket column.
BUCKETED_TABLES = {
    "admissions": "hadm_id",
    "diagnoses_icd": "hadm_id",
    "icustays": "hadm_id",
    "patients": "subject_id",
}
BUCKETED_SUFFIX = "_bucketed"


def _db(spark: SparkSession, database: str | None) -> str:
    return database or fresh_database(spark)


def _los_report(adm: DataFrame, dx: DataFrame) -> DataFrame:
    return reports.avg_los_by_diagnosis(adm, dx).orderBy(
        F.col("avg_length_of_stay").desc_nulls_last(), F.col("diagnosis_code").asc_nulls_last())


def _icu_report(adm: DataFrame, icu: DataFrame) -> DataFrame:
    return reports.icu_readmissions(adm, icu).orderBy(F.col("num_readmissions").desc(), "subject_id")


def _mortality_report(pat: DataFrame, adm: DataFrame) -> DataFrame:
    return reports.mortality_by_cohort(pat, adm).orderBy(
        F.col("mortality_rate_percentage").desc_nulls_last(), "gender", "birth_year")


def los_by_diagnosis_report(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Mean stay per stored diagnosis code, stored as ``diagnosis_avg_length_of_stays``."""
    adm, dx = tables(spark, folder, "admissions", "diagnoses_icd")
    return materialize(_los_report(adm, dx), f"{_db(spark, database)}.diagnosis_avg_length_of_stays")


def icu_readmissions_report(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Patients with more than one ICU stay, stored as ``readmissions_summary``."""
    adm, icu = tables(spark, folder, "admissions", "icustays")
    return materialize(_icu_report(adm, icu), f"{_db(spark, database)}.readmissions_summary")


def mortality_by_cohort_report(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Deaths and rate per gender and birth year, stored as ``mortality_rate_summary``."""
    pat, adm = tables(spark, folder, "patients", "admissions")
    return materialize(_mortality_report(pat, adm), f"{_db(spark, database)}.mortality_rate_summary")


def write_bucketed_copies(spark: SparkSession, folder: str, database: str, names=tuple(BUCKETED_TABLES),
                          buckets: int = BUCKETS) -> DataFrame:
    """Write core tables (all four by default) as bucketed ORC tables; one (table_name, row_count) row each."""
    counts = []
    for name in names:
        (src,) = tables(spark, folder, name)
        copy = bucketed_table(src, f"{database}.{name}{BUCKETED_SUFFIX}", BUCKETED_TABLES[name], buckets)
        counts.append(copy.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def bucketed_warehouse_copies(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write bucketed ORC copies of the core tables; one (table_name, row_count) row each."""
    return write_bucketed_copies(spark, folder, _db(spark, database))


def _bucketed(spark: SparkSession, database: str, *names: str) -> list[DataFrame]:
    return [spark.table(f"{database}.{n}{BUCKETED_SUFFIX}") for n in names]


def _ensure_copies(spark: SparkSession, folder: str, database: str | None, *names: str) -> str:
    """Database holding bucketed copies of the named tables of ``folder``.

    A database that the caller names is used as it stands, so that many reports can
    share its copies; without one, new copies are written, as the tables may have changed.
    """
    if database is None:
        database = fresh_database(spark, "clinspark_bucketed")
        write_bucketed_copies(spark, folder, database, names)
    return database


def _result_db(spark: SparkSession, database: str | None) -> str:
    """Where a bucketed report is stored: the given database, else a new one per run."""
    return database or fresh_database(spark)


def los_by_diagnosis_bucketed(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The mean stay report over the bucketed copies (co-bucketed join, no shuffle before it)."""
    db = _ensure_copies(spark, folder, database, "admissions", "diagnoses_icd")
    adm, dx = _bucketed(spark, db, "admissions", "diagnoses_icd")
    target = f"{_result_db(spark, database)}.diagnosis_avg_length_of_stays_bucketed"
    return materialize(_los_report(adm, dx), target)


def icu_readmissions_bucketed(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The repeat ICU stay report over the bucketed copies, stored under its own name."""
    db = _ensure_copies(spark, folder, database, "admissions", "icustays")
    adm, icu = _bucketed(spark, db, "admissions", "icustays")
    target = f"{_result_db(spark, database)}.readmissions_summary_bucketed"
    return materialize(_icu_report(adm, icu), target)


def mortality_by_cohort_bucketed(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The mortality per gender and birth year report over the bucketed copies."""
    db = _ensure_copies(spark, folder, database, "patients", "admissions")
    pat, adm = _bucketed(spark, db, "patients", "admissions")
    target = f"{_result_db(spark, database)}.mortality_rate_summary_bucketed"
    return materialize(_mortality_report(pat, adm), target)


def _typed_table(spark: SparkSession, typed: DataFrame, name: str, table: str, database: str | None) -> DataFrame:
    full = f"{_db(spark, database)}.{table}"
    if not spark.catalog.tableExists(full):
        spark.sql(f"CREATE TABLE {full} ({TYPED_DDL[name]}) USING parquet")
        columns = [f.name for f in spark.table(full).schema.fields]
        typed.select(*columns).write.insertInto(full)
        return spark.table(full)
    return replace_table_rows(typed, full)


def admissions_typed_table(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Admissions declared with its fixed schema; text times parsed (unreadable -> NULL)."""
    (adm,) = tables(spark, folder, "admissions")
    return _typed_table(spark, cohorts.typed_admissions(adm), "admissions", "admissions_typed", database)


def patients_typed_table(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Patients declared with its fixed schema; text dates parsed (unreadable -> NULL)."""
    (pat,) = tables(spark, folder, "patients")
    return _typed_table(spark, cohorts.typed_patients(pat), "patients", "patients_typed", database)


UPSERT_COLUMNS = ["hadm_id", "row_id", "subject_id", "admittime", "dischtime", "admission_type",
                  "hospital_expire_flag"]


def upsert_admissions(adm: DataFrame, table: str, location_root: str) -> DataFrame:
    """Merge an admissions extract into a typed table keyed by hadm_id (largest row_id wins)."""
    rows = (cohorts.typed_admissions(adm.select(*UPSERT_COLUMNS))
            .filter(F.col("hadm_id").isNotNull()))
    return merge_into(rows, table, ["hadm_id"], ["row_id"], location_root)


def admissions_upsert(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the admissions extract into a typed table keyed by hadm_id."""
    (adm,) = tables(spark, folder, "admissions")
    db = _db(spark, database)
    return upsert_admissions(adm, f"{db}.admissions_current", run_dir(spark, "admissions-current"))


def chartevents_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write chartevents with stored copies removed (one row per row_id) and return it."""
    (chart,) = tables(spark, folder, "chartevents")
    target = output or run_dir(spark, "chartevents-dedup")
    cohorts.distinct_rows(chart).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
