"""Inner equi-joins between the core tables.

NULL keys never match. Columns present on both sides (other than the key)
keep the left side's name and get a prefix on the right side, so results
never carry two columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_prefixed(left: DataFrame, right: DataFrame, key: str, prefix: str) -> DataFrame:
    """``left JOIN right USING (key)``, renaming clashing right-hand columns."""
    clashes = {c: f"{prefix}{c}" for c in right.columns if c != key and c in left.columns}
    if clashes:
        right = right.withColumnsRenamed(clashes)
    return left.join(right, key, "inner")


def join_diagnoses(adm: DataFrame, dx: DataFrame) -> DataFrame:
    """One row per diagnosis of an admission."""
    return join_prefixed(adm, dx, "hadm_id", "dx_")


def join_patients(adm: DataFrame, pat: DataFrame) -> DataFrame:
    """Admissions with their patient's demographics."""
    return join_prefixed(adm, pat, "subject_id", "pat_")


def join_icustays(adm: DataFrame, icu: DataFrame) -> DataFrame:
    """One row per ICU stay of an admission."""
    return join_prefixed(adm, icu, "hadm_id", "icu_")


def join_bucketed(spark, left: str, right: str, key: str, prefix: str = "r_") -> DataFrame:
    """Join two catalog tables on ``key``.

    When both tables are bucketed on ``key`` with the same bucket count, the
    sort-merge join reads them bucket by bucket without any exchange.
    """
    return join_prefixed(spark.table(left), spark.table(right), key, prefix)
