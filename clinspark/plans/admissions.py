"""Jobs over the admissions extract: cohorts, stays, mortality and summaries.

Each job takes ``(spark, folder)``, reads the Parquet tables in ``folder``
and returns a DataFrame. The ``*_SQL`` constants state the same results in
portable SQL over tables of the same names (used as test oracles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import cohorts, reports
from clinspark.plans._io import tables

# Portable SQL building blocks for the oracles: parse M/d/yyyy H:mm text.
SQL_TIME = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
            "THEN try_strptime({c}, '%m/%d/%Y %H:%M') END)")


def sql_time(c: str) -> str:
    """Parsed time as a plain (UTC wall-clock) timestamp, for date arithmetic."""
    return SQL_TIME.format(c=c)


def sql_instant(c: str) -> str:
    """Parsed time as an instant (timestamp with time zone), for output columns."""
    return f"timezone('UTC', {sql_time(c)})"


def sql_round_ratio(num: str, den: str, factor: int = 1) -> str:
    """Exact half-away-from-zero rounding of factor*num/den to 2 decimals."""
    return (f"(CASE WHEN {den} <> 0 THEN CAST(sign({num}) * ((200 * {factor} * abs({num}) + {den}) "
            f"// (2 * {den})) AS DOUBLE) / 100 END)")


def admission_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored admission types, NULL included."""
    (adm,) = tables(spark, folder, "admissions")
    return cohorts.admission_types(adm)


ADMISSION_TYPES_SQL = "SELECT DISTINCT admission_type FROM admissions"


def admissions_of_type(spark: SparkSession, folder: str, kind: str = "EMERGENCY") -> DataFrame:
    """Stored admission rows of one exact type, with the cohort columns."""
    (adm,) = tables(spark, folder, "admissions")
    return cohorts.admissions_of_type(adm, kind)


ADMISSIONS_OF_TYPE_SQL = """
SELECT row_id, subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admission_location
FROM admissions WHERE admission_type = 'EMERGENCY'
"""


def admission_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed admit/discharge times and calendar-day stay per distinct admission row."""
    (adm,) = tables(spark, folder, "admissions")
    return cohorts.admission_stays(adm).select(
        "row_id", "subject_id", "hadm_id", "admittime", "dischtime", "length_of_stay")


ADMISSION_LENGTH_OF_STAY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id,
             {sql_time('admittime')} AS admittime, {sql_time('dischtime')} AS dischtime FROM admissions)
SELECT row_id, subject_id, hadm_id, timezone('UTC', admittime) AS admittime, timezone('UTC', dischtime) AS dischtime,
       CAST(date_diff('day', CAST(admittime AS DATE), CAST(dischtime AS DATE)) AS INTEGER) AS length_of_stay
FROM a
"""


def median_los(spark: SparkSession, folder: str) -> DataFrame:
    """Median valid stay over admission-diagnosis pairs."""
    adm, dx = tables(spark, folder, "admissions", "diagnoses_icd")
    return reports.median_los(adm, dx)


MEDIAN_LOS_SQL = f"""
WITH a AS (SELECT hadm_id, date_diff('day', CAST({sql_time('admittime')} AS DATE),
                                       CAST({sql_time('dischtime')} AS DATE)) AS los FROM admissions),
v AS (SELECT a.los FROM a JOIN diagnoses_icd d ON a.hadm_id = d.hadm_id WHERE a.los >= 0),
c AS (SELECT los, count(*) OVER (ORDER BY los RANGE UNBOUNDED PRECEDING) AS cum, count(*) OVER () AS n FROM v)
SELECT CAST(min(los) FILTER (WHERE cum >= 0.5 * n) AS INTEGER) AS median_los FROM c
"""


def los_quantiles_by_admission_type(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of valid stays per stored admission type."""
    (adm,) = tables(spark, folder, "admissions")
    return reports.los_quantiles_by_admission_type(adm)


LOS_QUANTILES_BY_ADMISSION_TYPE_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, admission_type,
             date_diff('day', CAST({sql_time('admittime')} AS DATE), CAST({sql_time('dischtime')} AS DATE)) AS los
           FROM admissions),
c AS (SELECT admission_type, los,
             count(*) OVER (PARTITION BY admission_type ORDER BY los RANGE UNBOUNDED PRECEDING) AS cum,
             count(*) OVER (PARTITION BY admission_type) AS n
      FROM a WHERE los >= 0)
SELECT admission_type, CAST(max(n) AS BIGINT) AS admissions,
       CAST(min(los) FILTER (WHERE cum >= 0.25 * n) AS INTEGER) AS p25_los,
       CAST(min(los) FILTER (WHERE cum >= 0.5 * n) AS INTEGER) AS p50_los,
       CAST(min(los) FILTER (WHERE cum >= 0.75 * n) AS INTEGER) AS p75_los
FROM c GROUP BY admission_type
"""


def mortality_by_admission_type(spark: SparkSession, folder: str) -> DataFrame:
    """In-hospital deaths, admissions and death rate per stored admission type."""
    (adm,) = tables(spark, folder, "admissions")
    return reports.mortality_by_admission_type(adm)


MORTALITY_BY_ADMISSION_TYPE_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, admission_type, hospital_expire_flag FROM admissions),
g AS (SELECT admission_type, count(*) AS admissions,
             count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths FROM a GROUP BY admission_type)
SELECT admission_type, admissions, deaths,
       {sql_round_ratio('deaths', 'admissions', 100)} AS mortality_rate_percentage FROM g
"""


def patient_admission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: admissions, first admit, last discharge, total stay days, in-hospital death."""
    (adm,) = tables(spark, folder, "admissions")
    return reports.patient_admission_summary(adm)


PATIENT_ADMISSION_SUMMARY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hospital_expire_flag,
             {sql_time('admittime')} AS admittime, {sql_time('dischtime')} AS dischtime FROM admissions)
SELECT subject_id, count(*) AS admissions, timezone('UTC', min(admittime)) AS first_admittime,
       timezone('UTC', max(dischtime)) AS last_dischtime,
       CAST(sum(date_diff('day', CAST(admittime AS DATE), CAST(dischtime AS DATE))) AS BIGINT) AS total_los_days,
       CAST(max(CASE WHEN hospital_expire_flag = 1 THEN 1 ELSE 0 END) AS INTEGER) AS died_in_hospital
FROM a GROUP BY subject_id
"""


def age_at_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age (365.25-day years) at each admission."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    return cohorts.admission_ages(adm, pat).select("row_id", "hadm_id", "subject_id", "approx_age")


AGE_AT_ADMISSION_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, hadm_id, subject_id, {sql_time('admittime')} AS admittime FROM admissions),
p AS (SELECT DISTINCT ON (row_id) row_id, subject_id, {sql_time('dob')} AS dob FROM patients)
SELECT a.row_id, a.hadm_id, a.subject_id,
       (epoch(a.admittime) - epoch(p.dob)) / 31557600.0 AS approx_age
FROM a JOIN p ON a.subject_id = p.subject_id
"""


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per ten-year band of age at admission."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    bands = cohorts.age_bands(cohorts.admission_ages(adm, pat))
    return bands.groupBy("age_band").agg(F.count(F.lit(1)).alias("admissions"))


AGE_BAND_DISTRIBUTION_SQL = f"""
WITH x AS ({AGE_AT_ADMISSION_SQL})
SELECT CAST(10 * floor(approx_age / 10) AS INTEGER) AS age_band, count(*) AS admissions
FROM x WHERE approx_age IS NOT NULL GROUP BY 1
"""


def mortality_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """In-hospital death rate per ten-year band of age at admission."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    bands = cohorts.age_bands(cohorts.admission_ages(adm, pat, extra=("hospital_expire_flag",)))
    return reports.mortality_by_age_band(bands)


MORTALITY_BY_AGE_BAND_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hospital_expire_flag,
             {sql_time('admittime')} AS admittime FROM admissions),
p AS (SELECT DISTINCT ON (row_id) row_id, subject_id, {sql_time('dob')} AS dob FROM patients),
x AS (SELECT CAST(10 * floor((epoch(a.admittime) - epoch(p.dob)) / 31557600.0 / 10) AS INTEGER) AS age_band,
             a.hospital_expire_flag AS flag
      FROM a JOIN p ON a.subject_id = p.subject_id
      WHERE a.admittime IS NOT NULL AND p.dob IS NOT NULL),
g AS (SELECT age_band, count(*) AS admissions, count(*) FILTER (WHERE flag = 1) AS deaths FROM x GROUP BY age_band)
SELECT age_band, admissions, deaths, {sql_round_ratio('deaths', 'admissions', 100)} AS mortality_rate_percentage FROM g
"""


def age_at_death_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age at death per stored gender over the patients table."""
    (pat,) = tables(spark, folder, "patients")
    return reports.age_at_death_by_gender(pat)


AGE_AT_DEATH_BY_GENDER_SQL = f"""
WITH p AS (SELECT DISTINCT ON (row_id) row_id, gender, {sql_time('dob')} AS dob, {sql_time('dod')} AS dod FROM patients)
SELECT gender, count(*) AS patients,
       CAST(sum(CAST(floor((epoch(dod) - epoch(dob)) / 86400) AS BIGINT)) AS DOUBLE) / count(*) / 365.2425 AS average_age
FROM p WHERE dob IS NOT NULL AND dod IS NOT NULL GROUP BY gender
"""


def mortality_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths, admissions and rate per stored gender and birth year (not stored as a table)."""
    pat, adm = tables(spark, folder, "patients", "admissions")
    return reports.mortality_by_cohort(pat, adm)


MORTALITY_BY_COHORT_SQL = f"""
WITH j AS (SELECT p.gender, CAST(year({sql_time('p.dob')}) AS INTEGER) AS birth_year, a.hospital_expire_flag AS flag
           FROM patients p JOIN admissions a ON p.subject_id = a.subject_id),
g AS (SELECT gender, birth_year, count(*) FILTER (WHERE flag = 1) AS mortality_count, count(*) AS total_admissions
      FROM j GROUP BY gender, birth_year)
SELECT gender, birth_year, mortality_count, total_admissions,
       {sql_round_ratio('mortality_count', 'total_admissions', 100)} AS mortality_rate_percentage FROM g
"""

ADMISSIONS_TYPED_TABLE_SQL = f"""
SELECT row_id, subject_id, hadm_id, {sql_instant('admittime')} AS admittime, {sql_instant('dischtime')} AS dischtime,
       {sql_instant('deathtime')} AS deathtime, admission_type, admission_location, discharge_location, insurance,
       language, religion, marital_status, ethnicity, {sql_instant('edregtime')} AS edregtime,
       {sql_instant('edouttime')} AS edouttime, diagnosis, hospital_expire_flag, has_chartevents_data
FROM admissions
"""

PATIENTS_TYPED_TABLE_SQL = f"""
SELECT row_id, subject_id, gender, {sql_instant('dob')} AS dob, {sql_instant('dod')} AS dod,
       {sql_instant('dod_hosp')} AS dod_hosp, {sql_instant('dod_ssn')} AS dod_ssn, expire_flag
FROM patients
"""

ADMISSIONS_UPSERT_SQL = f"""
SELECT hadm_id, row_id, subject_id, {sql_instant('admittime')} AS admittime, {sql_instant('dischtime')} AS dischtime,
       admission_type, hospital_expire_flag
FROM (SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY row_id DESC) AS rn
      FROM admissions WHERE hadm_id IS NOT NULL) WHERE rn = 1
"""


def _failures(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null_count, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {sql_time(column)} IS NULL) AS failed_count "
            f"FROM {table}")


TIME_PARSE_FAILURES_SQL = " UNION ALL ".join(
    [_failures("patients", c) for c in ("dob", "dod", "dod_hosp", "dod_ssn")]
    + [_failures("admissions", c) for c in ("admittime", "dischtime", "deathtime", "edregtime", "edouttime")])

BUCKETED_WAREHOUSE_COPIES_SQL = """
SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL SELECT 'diagnoses_icd', count(*) FROM diagnoses_icd
UNION ALL SELECT 'icustays', count(*) FROM icustays
UNION ALL SELECT 'patients', count(*) FROM patients
"""

CHARTEVENTS_DEDUP_SQL = "SELECT DISTINCT ON (row_id) * FROM chartevents"
