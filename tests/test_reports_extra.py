"""Reports without a SQL statement: approximate counts, trends, patient lines, uniqueness laws."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clinspark.operators import cohorts, reports, trends
from clinspark.plans import diagnoses, readmission, streams, warehouse
from clinspark.plans import trends as trend_jobs


def test_approx_patients_within_ten_percent_and_exact_when_small(spark, sf001):
    approx = {r[0]: r[1] for r in diagnoses.approx_patients_per_code(spark, sf001).collect()}
    exact = {r["icd9_code"]: r["patients"] for r in diagnoses.diagnosis_code_frequency(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for code, n in exact.items():
        if n <= 10:
            assert approx[code] == n, code
        else:
            assert abs(approx[code] - n) <= 0.1 * n, code


def test_parse_patient_lines_rules(spark):
    # Patient lines made up for the test: a header, padded fields, an empty death, month 13.
    lines = ["ROW_ID,SUBJECT_ID,GENDER,DOB,DOD", "1,10,M,1/2/2001 3:04, 5/6/2071 7:8 ", "2,11,F,1/2/2001 3:04,",
             "3,12,F,13/2/2001 3:04,1/1/2070 0:00", "4,13", "5,14,M,2/29/2000 0:00,3/1/2000 0:00,extra"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r["line_id"]: (r["dob"], r["dod"]) for r in cohorts.parse_patient_lines(df).collect()}
    assert got == {1: (dt.datetime(2001, 1, 2, 3, 4), dt.datetime(2071, 5, 6, 7, 8)),
                   5: (dt.datetime(2000, 2, 29), dt.datetime(2000, 3, 1))}


def test_average_age_has_no_row_without_lines(spark):
    empty = spark.createDataFrame([], "dob timestamp, dod timestamp")
    assert reports.average_age_at_death(empty).count() == 0


def test_one_row_per_key_laws(spark, odd):
    dedup = warehouse.chartevents_dedup(spark, odd)
    assert dedup.count() == dedup.select("row_id").distinct().count()
    raw = spark.read.parquet(os.path.join(odd, "chartevents.parquet"))
    assert raw.subtract(dedup).count() == 0
    split = readmission.readmission_split(spark, odd)
    assert split.count() == readmission.readmission_dataset(spark, odd).count()
    per = split.groupBy("subject_id").agg(F.countDistinct("side").alias("n"))
    assert per.filter("n > 1").count() == 0


def test_forecast_of_a_straight_line_is_exact(spark):
    rows = [(1, 220045, h, 60.0 + 2.0 * h, 1) for h in range(10)]
    hourly = spark.createDataFrame(rows, "icustay_id long, itemid int, hour long, hourly_mean double, readings long")
    f = trends.linear_forecast(hourly, history_hours=24, horizon_hours=6).first()
    assert abs(f["slope_per_hour"] - 2.0) < 1e-9
    assert abs(f["forecast_value"] - (60.0 + 2.0 * 15)) < 1e-9
    assert f["forecast_alert"] == "OK"


def test_trend_anomaly_finds_a_planted_spike(spark):
    rows = [(1, 220045, h, 80.0 + (h % 2), 1) for h in range(12)] + [(1, 220045, 12, 150.0, 1)]
    hourly = spark.createDataFrame(rows, "icustay_id long, itemid int, hour long, hourly_mean double, readings long")
    hourly = hourly.withColumn("hour_start", F.timestamp_seconds(F.col("hour") * 3600))
    found = trends.trend_anomalies(hourly).collect()
    assert [(r["hour_start"], r["direction"]) for r in found] == [(dt.datetime(1970, 1, 1, 12), "rising")]


def test_stream_queries_give_one_row_per_key(spark, odd):
    dedup = streams.vital_message_dedup_stream(spark, odd)
    assert dedup.count() == dedup.select("row_id").distinct().count()
    latest = streams.latest_vitals_per_stay(spark, odd)
    assert latest.count() == latest.select("icustay_id", "itemid").distinct().count()
    points = streams.vital_alert_stream(spark, odd)
    assert points.count() == points.select("msg_offset").distinct().count()


def test_streamed_risk_equals_batch_scoring(spark, sf001):
    from clinspark.plans import trends as trend_jobs
    from clinspark.streaming.messages import decode_vitals
    got = {r["icustay_id"]: r for r in trend_jobs.vitals_risk_prediction(spark, sf001).collect()}
    msgs = spark.read.parquet(os.path.join(sf001, "vital_messages.parquet"))
    adm = spark.read.parquet(os.path.join(sf001, "admissions.parquet"))
    decoded = decode_vitals(msgs).filter(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    feats = trends.stay_vital_features(decoded)
    outcomes = (adm.dropDuplicates(["row_id"]).filter(F.col("hadm_id").isNotNull()).groupBy("hadm_id")
                .agg(F.max((F.col("hospital_expire_flag") == 1).cast("double")).alias("died")))
    model, labelled = trends.fit_risk_model(feats, outcomes)
    want = {r["icustay_id"]: r for r in trends.score_risk(model, labelled).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs(got[k]["risk_probability"] - w["risk_probability"]) < 1e-6
        assert got[k]["readings"] == w["readings"] and got[k]["side"] == w["side"]


def _hourly_means(spark, folder):
    import math
    chart = spark.read.parquet(os.path.join(folder, "chartevents.parquet")).dropDuplicates(["row_id"]).toPandas()
    chart = chart[chart.icustay_id.notna() & chart.charttime.notna() & chart.itemid.isin([220045, 220179])]
    chart = chart[chart.valuenum.notna() & ~chart.valuenum.apply(lambda v: isinstance(v, float) and math.isnan(v))]
    secs = chart.charttime.apply(lambda t: int(t.timestamp()))
    chart = chart.assign(hour=secs // 3600)
    return chart.groupby(["icustay_id", "itemid", "hour"]).valuenum.mean()


def test_trend_anomalies_equal_plain_python(spark, sf001):
    import statistics
    means = _hourly_means(spark, sf001)
    want = {}
    for (stay, item), series in means.groupby(level=[0, 1]):
        by_hour = {h: m for (_, _, h), m in series.items()}
        for h, m in by_hour.items():
            base = [by_hour[b] for b in range(h - 6, h) if b in by_hour]
            if len(base) >= 3 and statistics.stdev(base) > 0:
                z = (m - statistics.fmean(base)) / statistics.stdev(base)
                if abs(z) >= 3:
                    want[(int(stay), int(item), int(h))] = z
    got = {(r["icustay_id"], r["itemid"], int(r["hour_start"].replace(tzinfo=dt.timezone.utc).timestamp()) // 3600):
           r["z_score"] for r in trend_jobs.icu_trend_anomalies(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_forecast_equals_plain_python(spark, sf001):
    means = _hourly_means(spark, sf001)
    want = {}
    for (stay, item), series in means.groupby(level=[0, 1]):
        by_hour = {h: m for (_, _, h), m in series.items()}
        last = max(by_hour)
        pts = [(h - last, m) for h, m in by_hour.items() if h > last - 24]
        n = len(pts)
        sx, sy = sum(x for x, _ in pts), sum(y for _, y in pts)
        sxx, sxy = sum(x * x for x, _ in pts), sum(x * y for x, y in pts)
        den = n * sxx - sx * sx
        if n >= 3 and den != 0:
            slope = (n * sxy - sx * sy) / den
            want[(int(stay), int(item))] = (sy - slope * sx) / n + slope * 6
    got = {(r["icustay_id"], r["itemid"]): r["forecast_value"] for r in trend_jobs.vitals_forecast(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
