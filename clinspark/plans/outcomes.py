"""Outcome jobs: other illnesses, adjusted mortality and time to readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import outcomes
from clinspark.plans._io import tables
from clinspark.plans.admissions import sql_time
from clinspark.plans.readmission import READMISSION_LABELS_SQL


def charlson_comorbidity(spark: SparkSession, folder: str) -> DataFrame:
    """Charlson comorbidity index of every admission with diagnoses."""
    return outcomes.charlson_index(*tables(spark, folder, "diagnoses_icd"))


def _sql_group(codes: str) -> str:
    parts = [(part.split("-")[0], part.split("-")[-1]) for part in codes.split()]
    return "coalesce(bool_or(" + " OR ".join(f"substr(code, 1, {len(a)}) BETWEEN '{a}' AND '{b}'" for a, b in parts) + "), false)"


CHARLSON_COMORBIDITY_SQL = f"""
WITH d AS (SELECT hadm_id, upper(trim(icd9_code)) AS code FROM diagnoses_icd),
g AS (SELECT hadm_id, {', '.join(f'CAST({_sql_group(g.codes)} AS INTEGER) AS {g.name}' for g in outcomes.CHARLSON)} FROM d GROUP BY hadm_id),
c AS (SELECT hadm_id, {', '.join(f'{g.name} * (1 - {g.worse or 0}) AS {g.name}' for g in outcomes.CHARLSON)} FROM g)
SELECT hadm_id, CAST({' + '.join(g.name for g in outcomes.CHARLSON)} AS INTEGER) AS conditions,
       CAST({' + '.join(f'{g.weight} * {g.name}' for g in outcomes.CHARLSON)} AS INTEGER) AS charlson_index FROM c
"""


def careunit_adjusted_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Observed and expected hospital deaths per first care unit."""
    return outcomes.adjusted_mortality(*tables(spark, folder, "admissions", "patients", "icustays", "diagnoses_icd"))


CAREUNIT_ADJUSTED_MORTALITY_SQL = f"""
WITH u AS (SELECT DISTINCT ON (hadm_id) hadm_id, first_careunit AS careunit FROM icustays WHERE hadm_id IS NOT NULL ORDER BY hadm_id, intime, row_id),
p AS (SELECT subject_id, min({sql_time('dob')}) AS dob FROM patients GROUP BY subject_id),
i AS ({CHARLSON_COMORBIDITY_SQL}),
a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id, admission_type, hospital_expire_flag, {sql_time('admittime')} AS admittime FROM admissions),
s AS (SELECT careunit, CAST(coalesce(hospital_expire_flag, 0) = 1 AS INTEGER) AS died,
             10 * floor((epoch(admittime) - epoch(dob)) / 31557600.0 / 10) AS age, admission_type,
             CASE WHEN coalesce(charlson_index, 0) = 0 THEN 0 WHEN charlson_index < 3 THEN 1 ELSE 3 END AS ill
      FROM a JOIN u USING (hadm_id) LEFT JOIN p ON a.subject_id = p.subject_id LEFT JOIN i ON a.hadm_id = i.hadm_id),
e AS (SELECT careunit, died, avg(died) OVER (PARTITION BY age, admission_type, ill) AS expected FROM s)
SELECT careunit, count(*) AS admissions, CAST(sum(died) AS BIGINT) AS observed_deaths, sum(expected) AS expected_deaths,
       CASE WHEN sum(expected) > 0 THEN sum(died) / sum(expected) END AS mortality_ratio FROM e GROUP BY careunit
"""


def readmission_free_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of discharged patients not yet readmitted by each day, per admission type."""
    return outcomes.readmission_free_curve(*tables(spark, folder, "admissions", "patients"))


READMISSION_FREE_CURVE_SQL = f"""
WITH l AS ({READMISSION_LABELS_SQL}),
a AS (SELECT DISTINCT ON (row_id) row_id, admission_type, hospital_expire_flag, epoch({sql_time('dischtime')}) AS t FROM admissions),
p AS (SELECT subject_id, min(epoch({sql_time('dod')})) AS died FROM patients GROUP BY subject_id),
f AS (SELECT admission_type, t, epoch(next_admission_time) AS back, least(died, (SELECT max(epoch({sql_time('admittime')})) FROM admissions)) AS lost
      FROM a JOIN l USING (row_id) LEFT JOIN p ON l.subject_id = p.subject_id
      WHERE t IS NOT NULL AND coalesce(hospital_expire_flag, 0) <> 1 AND (next_admission_time IS NULL OR epoch(next_admission_time) >= t)),
d AS (SELECT admission_type, CAST(floor((coalesce(back, greatest(t, lost)) - t) / 86400) AS INTEGER) AS day, back FROM f),
e AS (SELECT admission_type, day, count(back) AS readmitted, count(*) - count(back) AS censored FROM d GROUP BY ALL),
r AS (SELECT *, CAST(sum(readmitted + censored) OVER (PARTITION BY admission_type ORDER BY day DESC) AS BIGINT) AS at_risk FROM e)
SELECT admission_type, day, at_risk, readmitted, censored,
       product(1 - readmitted / at_risk) OVER (PARTITION BY admission_type ORDER BY day) AS readmission_free FROM r
"""
