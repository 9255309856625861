"""Jobs over charted measurements: alerts, points, summaries and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import quality, vitals
from clinspark.plans._io import tables
from clinspark.plans.admissions import sql_time
from clinspark.plans.admissions import sql_round_ratio

# SQL form of the alert rules, for the oracles.
SQL_ALERT = """(CASE WHEN itemid = 220045 AND NOT isnan(valuenum) AND (valuenum < 40 OR valuenum > 120) THEN 'Heart Rate Alert'
      WHEN itemid = 220179 AND NOT isnan(valuenum) AND (valuenum < 90 OR valuenum > 180) THEN 'Systolic BP Alert'
      ELSE 'OK' END)"""


def vital_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every charted row labelled with its alert or OK."""
    (chart,) = tables(spark, folder, "chartevents")
    return vitals.vital_alerts(chart.select("row_id", "subject_id", "itemid", "valuenum"))


VITAL_ALERTS_SQL = f"SELECT row_id, subject_id, itemid, valuenum, {SQL_ALERT} AS alert FROM chartevents"


def alert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Time-series alert points of charted rows (OK included), at event time."""
    (chart,) = tables(spark, folder, "chartevents")
    labelled = vitals.vital_alerts(chart.select("row_id", "subject_id", "itemid", "valuenum", "charttime"))
    return vitals.alert_points(labelled)


ALERT_POINTS_SQL = f"""
SELECT 'vital_signs_alerts' AS measurement, row_id, subject_id, itemid, valuenum, {SQL_ALERT} AS alert,
       charttime AS time
FROM chartevents WHERE itemid IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
"""


def vital_alert_counts_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: heart rate and blood pressure readings and how many were alerts."""
    (chart,) = tables(spark, folder, "chartevents")
    return vitals.vital_alert_counts_by_patient(chart)


_READINGS_SQL = """(SELECT DISTINCT ON (row_id) row_id, subject_id, icustay_id, itemid, valuenum FROM chartevents)"""

VITAL_ALERT_COUNTS_BY_PATIENT_SQL = f"""
SELECT subject_id, count(*) AS readings,
       count(*) FILTER (WHERE itemid = 220045 AND (valuenum < 40 OR valuenum > 120)) AS heart_rate_alerts,
       count(*) FILTER (WHERE itemid = 220179 AND (valuenum < 90 OR valuenum > 180)) AS bp_alerts
FROM {_READINGS_SQL} c
WHERE itemid IN (220045, 220179) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
GROUP BY subject_id
"""


def alert_rate_by_careunit(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vital readings that were alerts per first ICU care unit."""
    chart, icu = tables(spark, folder, "chartevents", "icustays")
    return vitals.alert_rate_by_careunit(chart, icu)


ALERT_RATE_BY_CAREUNIT_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS_SQL} c
           WHERE itemid IN (220045, 220179) AND valuenum IS NOT NULL AND NOT isnan(valuenum)),
g AS (SELECT i.first_careunit, count(*) AS readings,
             count(*) FILTER (WHERE (r.itemid = 220045 AND (r.valuenum < 40 OR r.valuenum > 120))
                                 OR (r.itemid = 220179 AND (r.valuenum < 90 OR r.valuenum > 180))) AS alerts
      FROM r JOIN icustays i ON r.icustay_id = i.icustay_id GROUP BY i.first_careunit)
SELECT first_careunit, readings, alerts, {sql_round_ratio('alerts', 'readings', 100)} AS alert_rate_percentage FROM g
"""


def stay_vital_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ICU stay and item: rows, numeric readings, and min/max/mean of the readings."""
    (chart,) = tables(spark, folder, "chartevents")
    return vitals.stay_vital_summary(chart)


STAY_VITAL_SUMMARY_SQL = f"""
WITH c AS (SELECT icustay_id, itemid, CASE WHEN NOT isnan(valuenum) THEN valuenum END AS v
           FROM {_READINGS_SQL} x WHERE icustay_id IS NOT NULL AND itemid IS NOT NULL)
SELECT icustay_id, itemid, count(*) AS rows, count(v) AS readings, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value
FROM c GROUP BY icustay_id, itemid
"""


def readings_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, numeric readings and patients per charted dictionary item, with its label."""
    chart, items = tables(spark, folder, "chartevents", "d_items")
    return vitals.readings_per_item(chart, items)


READINGS_PER_ITEM_SQL = f"""
WITH l AS (SELECT itemid, min(label) AS label FROM d_items GROUP BY itemid)
SELECT c.itemid, l.label, count(*) AS rows,
       count(*) FILTER (WHERE c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)) AS numeric_readings,
       count(DISTINCT c.subject_id) AS patients
FROM {_READINGS_SQL} c JOIN l ON c.itemid = l.itemid GROUP BY c.itemid, l.label
"""


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each ICU stay's out-of-range readings grouped into episodes split by gaps over an hour."""
    (chart,) = tables(spark, folder, "chartevents")
    return vitals.alert_episodes(chart)


ALERT_EPISODES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (row_id) row_id, icustay_id, itemid, charttime, valuenum FROM chartevents),
a AS (SELECT * FROM c WHERE icustay_id IS NOT NULL AND charttime IS NOT NULL AND {SQL_ALERT} <> 'OK'),
f AS (SELECT *, CASE WHEN lag(charttime) OVER w IS NULL OR
                          epoch(charttime) - epoch(lag(charttime) OVER w) > 3600 THEN 1 ELSE 0 END AS nw
      FROM a WINDOW w AS (PARTITION BY icustay_id, itemid ORDER BY charttime)),
e AS (SELECT *, sum(nw) OVER (PARTITION BY icustay_id, itemid ORDER BY charttime, nw DESC
                              ROWS UNBOUNDED PRECEDING) AS ep FROM f)
SELECT icustay_id, itemid, min(charttime) AS episode_start, max(charttime) AS episode_end,
       count(*) AS readings, min(valuenum) AS min_value, max(valuenum) AS max_value
FROM e GROUP BY icustay_id, itemid, ep
"""


def late_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Charted measurements stored more than a day after they were taken."""
    (chart,) = tables(spark, folder, "chartevents")
    return quality.late_chart_rows(chart)


LATE_CHART_ROWS_SQL = """
WITH c AS (SELECT DISTINCT ON (row_id) row_id, icustay_id, charttime, storetime FROM chartevents)
SELECT row_id, icustay_id, charttime, storetime, (epoch(storetime) - epoch(charttime)) / 3600.0 AS delay_hours
FROM c WHERE charttime IS NOT NULL AND storetime IS NOT NULL AND epoch(storetime) - epoch(charttime) > 86400
"""


def chartevents_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions whose has-chart-data flag disagrees with the charted rows present."""
    adm, chart = tables(spark, folder, "admissions", "chartevents")
    return quality.chartevents_flag_check(adm, chart)


CHARTEVENTS_FLAG_CHECK_SQL = """
WITH a AS (SELECT DISTINCT ON (row_id) row_id, hadm_id, has_chartevents_data FROM admissions),
c AS (SELECT hadm_id, count(DISTINCT row_id) AS n FROM chartevents GROUP BY hadm_id),
j AS (SELECT a.row_id, a.hadm_id, a.has_chartevents_data, CAST(coalesce(c.n, 0) AS BIGINT) AS chart_rows
      FROM a LEFT JOIN c ON a.hadm_id = c.hadm_id)
SELECT * FROM j WHERE (has_chartevents_data = 1 AND chart_rows = 0) OR (has_chartevents_data = 0 AND chart_rows > 0)
"""


def time_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per text time column of the extracts: non-NULL values and values that do not parse."""
    pat, adm = tables(spark, folder, "patients", "admissions")
    return quality.time_parse_failures({"patients": pat, "admissions": adm})


def icu_hourly_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free hourly series of heart rate and systolic pressure per ICU stay."""
    (chart,) = tables(spark, folder, "chartevents")
    return vitals.icu_hourly_vitals(chart)


ICU_HOURLY_VITALS_SQL = """
WITH r AS (SELECT DISTINCT ON (icustay_id, itemid, charttime) icustay_id, itemid, charttime, valuenum FROM chartevents
           WHERE icustay_id IS NOT NULL AND itemid IN (220045, 220179) AND NOT isnan(valuenum)
           ORDER BY icustay_id, itemid, charttime, row_id DESC),
h AS (SELECT icustay_id, unnest(generate_series(date_trunc('hour', min(charttime)), date_trunc('hour', max(charttime)),
                                                INTERVAL 1 HOUR)) AS hour_start FROM r GROUP BY icustay_id),
e AS (SELECT *, hour_start + INTERVAL 1 HOUR AS hour_end FROM h)
SELECT e.icustay_id, e.hour_start, a.valuenum AS heart_rate, a.charttime AS heart_rate_time,
       b.valuenum AS systolic_bp, b.charttime AS systolic_bp_time
FROM e ASOF LEFT JOIN (SELECT * FROM r WHERE itemid = 220045) a ON e.icustay_id = a.icustay_id AND e.hour_end > a.charttime
       ASOF LEFT JOIN (SELECT * FROM r WHERE itemid = 220179) b ON e.icustay_id = b.icustay_id AND e.hour_end > b.charttime
"""


def record_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose times contradict those of another record or their own."""
    return quality.record_consistency_checks(*tables(spark, folder, "admissions", "patients", "icustays", "chartevents"))


RECORD_CONSISTENCY_CHECKS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id, {sql_time('admittime')} AS admittime,
                  {sql_time('dischtime')} AS dischtime FROM admissions),
p AS (SELECT subject_id, {sql_time('dod')} AS dod FROM patients)
SELECT DISTINCT * FROM (
  SELECT 'discharged_before_admission' AS rule, row_id, subject_id FROM a WHERE dischtime < admittime
  UNION ALL SELECT 'overlapping_admission', a.row_id, a.subject_id FROM a JOIN a b ON a.subject_id = b.subject_id
    AND a.hadm_id <> b.hadm_id AND a.admittime >= b.admittime AND a.admittime < b.dischtime
  UNION ALL SELECT 'admitted_after_death', a.row_id, a.subject_id FROM a JOIN p ON a.subject_id = p.subject_id
    AND CAST(a.admittime AS DATE) > CAST(p.dod AS DATE)
  UNION ALL SELECT 'stay_outside_admission', i.row_id, i.subject_id FROM icustays i JOIN a ON i.hadm_id = a.hadm_id
    AND (i.intime < a.admittime OR i.intime > a.dischtime)
  UNION ALL SELECT 'reading_outside_stay', c.row_id, c.subject_id FROM chartevents c JOIN icustays i
    ON c.icustay_id = i.icustay_id AND (c.charttime < i.intime OR c.charttime > i.outtime))
"""
