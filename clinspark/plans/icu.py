"""Jobs over ICU stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import first_day, reports
from clinspark.operators.model import train_test_split
from clinspark.plans._io import tables
from clinspark.plans.admissions import sql_time
from clinspark.session import shared_dir


def icu_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with more than one ICU stay against their admissions (not stored)."""
    adm, icu = tables(spark, folder, "admissions", "icustays")
    return reports.icu_readmissions(adm, icu)


ICU_READMISSIONS_SQL = """
SELECT a.subject_id, count(i.icustay_id) AS num_readmissions
FROM admissions a JOIN icustays i ON a.hadm_id = i.hadm_id
GROUP BY a.subject_id HAVING count(i.icustay_id) > 1
"""


def icu_stays_per_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Number of admissions with zero, one, two or more distinct ICU stays."""
    adm, icu = tables(spark, folder, "admissions", "icustays")
    return reports.icu_stays_per_admission(adm, icu)


ICU_STAYS_PER_ADMISSION_SQL = """
WITH a AS (SELECT DISTINCT hadm_id FROM admissions WHERE hadm_id IS NOT NULL),
s AS (SELECT a.hadm_id, count(DISTINCT i.icustay_id) AS stays
      FROM a LEFT JOIN icustays i ON a.hadm_id = i.hadm_id GROUP BY a.hadm_id)
SELECT CAST(stays AS BIGINT) AS stays, count(*) AS admissions FROM s GROUP BY stays
"""


def icu_los_by_careunit(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays and mean stored ICU length of stay per first care unit."""
    (icu,) = tables(spark, folder, "icustays")
    return reports.icu_los_by_careunit(icu)


ICU_LOS_BY_CAREUNIT_SQL = f"""
WITH g AS (SELECT first_careunit, count(*) AS stays,
                  sum(CAST(round(los * 1000000000) AS HUGEINT)) AS s, count(los) AS n
           FROM icustays GROUP BY first_careunit)
SELECT first_careunit, stays,
       (CASE WHEN n <> 0 THEN CAST(sign(s) * ((2 * abs(s) + 10000000 * n) // (20000000 * n)) AS DOUBLE) / 100 END) AS avg_los_days
FROM g
"""


def careunit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays that ended in another care unit than they began, per pair of units."""
    (icu,) = tables(spark, folder, "icustays")
    return reports.careunit_changes(icu)


CAREUNIT_CHANGES_SQL = """
SELECT first_careunit, last_careunit, count(*) AS stays FROM icustays
WHERE first_careunit <> last_careunit GROUP BY 1, 2
"""


def careunit_occupancy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays present per first care unit and hour."""
    (icu,) = tables(spark, folder, "icustays")
    return reports.careunit_occupancy_hourly(icu)


CAREUNIT_OCCUPANCY_HOURLY_SQL = """
WITH s AS (SELECT first_careunit,
                  CAST(floor(epoch_us(intime) / 3600000000) AS BIGINT) AS a,
                  CAST(ceil(epoch_us(outtime) / 3600000000) AS BIGINT) AS b
           FROM icustays WHERE intime IS NOT NULL AND outtime IS NOT NULL AND outtime > intime),
h AS (SELECT first_careunit, unnest(range(a, b)) AS h FROM s)
SELECT first_careunit, to_timestamp(h * 3600) AS hour_start, count(*) AS stays_present
FROM h GROUP BY first_careunit, h
"""


def careunit_transfer_flow(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays moving between care units per day."""
    (icu,) = tables(spark, folder, "icustays")
    return reports.careunit_transfer_flow(icu)


CAREUNIT_TRANSFER_FLOW_SQL = """
SELECT CAST(outtime AT TIME ZONE 'UTC' AS DATE) AS flow_date, first_careunit AS from_careunit, last_careunit AS to_careunit, count(*) AS stays
FROM icustays WHERE first_careunit <> last_careunit GROUP BY ALL
"""


def icu_first_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Age, first-day heart rate and systolic pressure, and in-hospital death, per ICU stay."""
    return first_day.first_day_features(*tables(spark, folder, "icustays", "chartevents", "admissions", "patients"))


ICU_FIRST_DAY_FEATURES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (row_id) row_id, icustay_id, itemid, charttime, valuenum FROM chartevents
           WHERE itemid IN (220045, 220179) AND valuenum IS NOT NULL AND NOT isnan(valuenum)),
v AS (SELECT i.row_id, count(valuenum) FILTER (itemid = 220045) AS hn, min(valuenum) FILTER (itemid = 220045) AS h1,
             max(valuenum) FILTER (itemid = 220045) AS h2, avg(valuenum) FILTER (itemid = 220045) AS h3,
             count(valuenum) FILTER (itemid = 220179) AS sn, min(valuenum) FILTER (itemid = 220179) AS s1,
             max(valuenum) FILTER (itemid = 220179) AS s2, avg(valuenum) FILTER (itemid = 220179) AS s3
      FROM icustays i JOIN c ON i.icustay_id = c.icustay_id AND c.charttime >= i.intime AND c.charttime < i.intime + INTERVAL 24 HOUR
      GROUP BY i.row_id),
p AS (SELECT subject_id, min({sql_time('dob')}) AS dob FROM patients GROUP BY subject_id),
a AS (SELECT hadm_id, max(CASE WHEN hospital_expire_flag = 1 THEN 1 ELSE 0 END) AS died FROM admissions GROUP BY hadm_id)
SELECT i.row_id, i.subject_id, i.icustay_id, i.first_careunit, (epoch(i.intime) - epoch(p.dob)) / 31557600.0 AS approx_age,
       coalesce(hn, 0) AS heart_rate_readings, h1 AS heart_rate_min, h2 AS heart_rate_max, h3 AS heart_rate_mean,
       coalesce(sn, 0) AS systolic_readings, s1 AS systolic_min, s2 AS systolic_max, s3 AS systolic_mean, died AS died_in_hospital
FROM icustays i LEFT JOIN v USING (row_id) LEFT JOIN p ON i.subject_id = p.subject_id LEFT JOIN a ON i.hadm_id = a.hadm_id
"""


def icu_mortality_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict in-hospital death from each ICU stay's first day; returns the scored stays of held-out patients.

    Logs accuracy and the area under the ROC curve.
    """
    shared_dir(spark)
    stays = icu_first_day_features(spark, folder).where(f"{first_day.LABEL} IS NOT NULL").checkpoint()
    train, test = train_test_split(stays, key="subject_id")
    scored = first_day.predict_mortality(first_day.fit_mortality_model(train), test)
    first_day.report_mortality(scored)
    return scored
