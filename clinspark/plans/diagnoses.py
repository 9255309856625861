"""Jobs over diagnoses: stay per code, code frequencies, co-occurring pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import cooccurrence, pathways, quality, reports
from clinspark.plans._io import tables
from clinspark.plans.admissions import sql_round_ratio, sql_time


def los_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Mean calendar-day stay per stored diagnosis code (not stored as a table)."""
    adm, dx = tables(spark, folder, "admissions", "diagnoses_icd")
    return reports.avg_los_by_diagnosis(adm, dx)


LOS_BY_DIAGNOSIS_SQL = f"""
WITH a AS (SELECT hadm_id, date_diff('day', CAST({sql_time('admittime')} AS DATE),
                                       CAST({sql_time('dischtime')} AS DATE)) AS los FROM admissions),
j AS (SELECT d.icd9_code AS diagnosis_code, a.los FROM a JOIN diagnoses_icd d ON a.hadm_id = d.hadm_id),
g AS (SELECT diagnosis_code, sum(los) AS s, count(los) AS n FROM j GROUP BY diagnosis_code)
SELECT diagnosis_code, {sql_round_ratio('s', 'n')} AS avg_length_of_stay FROM g
"""


def top_diagnoses_by_los(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten codes with the longest mean stay, ranked."""
    return reports.top_diagnoses_by_los(los_by_diagnosis(spark, folder), n)


TOP_DIAGNOSES_BY_LOS_SQL = f"""
WITH r AS ({LOS_BY_DIAGNOSIS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_length_of_stay DESC NULLS LAST, diagnosis_code ASC NULLS LAST) AS INTEGER) AS rank,
       diagnosis_code, avg_length_of_stay
FROM r ORDER BY rank LIMIT 10
"""


def diagnosis_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, admissions and patients per trimmed diagnosis code."""
    (dx,) = tables(spark, folder, "diagnoses_icd")
    return reports.diagnosis_code_frequency(dx)


DIAGNOSIS_CODE_FREQUENCY_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id, trim(icd9_code) AS icd9_code FROM diagnoses_icd)
SELECT icd9_code, count(*) AS diagnosis_rows, count(DISTINCT hadm_id) AS admissions,
       count(DISTINCT subject_id) AS patients
FROM d WHERE icd9_code IS NOT NULL AND icd9_code <> '' GROUP BY icd9_code
"""


def approx_patients_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients per trimmed code from mergeable sketches."""
    (dx,) = tables(spark, folder, "diagnoses_icd")
    return reports.approx_patients_per_code(dx)


def diagnosis_pairs(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` code pairs that occur together in the most admissions."""
    (dx,) = tables(spark, folder, "diagnoses_icd")
    return cooccurrence.diagnosis_pairs(dx, n)


DIAGNOSIS_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT hadm_id, trim(icd9_code) AS code FROM diagnoses_icd
           WHERE hadm_id IS NOT NULL AND icd9_code IS NOT NULL AND trim(icd9_code) <> ''),
p AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS admissions
      FROM s x JOIN s y ON x.hadm_id = y.hadm_id AND x.code < y.code GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, code_a, code_b) AS INTEGER) AS rank,
       code_a, code_b, admissions
FROM p ORDER BY rank LIMIT 100
"""


def diagnosis_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnoses that many patients get in the same order over their admissions."""
    adm, dx = tables(spark, folder, "admissions", "diagnoses_icd")
    return pathways.diagnosis_sequences(adm, dx)


def orphan_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis rows whose admission is missing from the admissions extract."""
    dx, adm = tables(spark, folder, "diagnoses_icd", "admissions")
    return quality.orphan_diagnoses(dx, adm)


ORPHAN_DIAGNOSES_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id, icd9_code FROM diagnoses_icd)
SELECT row_id, subject_id, hadm_id, icd9_code FROM d
WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = d.hadm_id)
"""
