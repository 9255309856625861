"""Vital-sign trend jobs: anomalies, forecasts and risk prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import trends
from clinspark.operators.cohorts import distinct_rows
from clinspark.plans._io import tables
from clinspark.plans import streams
from clinspark.session import run_dir
from clinspark.sources.changelog import read_current
from clinspark.streaming import jobs
from clinspark.streaming.messages import decode_vitals


def icu_trend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose mean heart rate or systolic pressure departs from the preceding six hours."""
    (chart,) = tables(spark, folder, "chartevents")
    return trends.trend_anomalies(trends.hourly_vitals(trends.chart_readings(chart)))


def vitals_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour linear forecast of each stay's heart rate and systolic pressure, with alert flag."""
    (chart,) = tables(spark, folder, "chartevents")
    return trends.linear_forecast(trends.hourly_vitals(trends.chart_readings(chart)))


def vitals_risk_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Risk level of each ICU stay from its streamed vital signs.

    A logistic regression of in-hospital death (from the admissions extract)
    is fitted on train-side patients' stay features; the message table is
    then read as a stream, and every stay's features are aggregated and
    scored as its messages arrive. Returns the final risk table with each
    stay's side of the patient split and known outcome.
    """
    msgs, adm = tables(spark, folder, "vital_messages", "admissions")
    decoded = decode_vitals(msgs).filter(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    outcomes = (distinct_rows(adm.select("row_id", "hadm_id", "hospital_expire_flag"))
                .filter(F.col("hadm_id").isNotNull())
                .groupBy("hadm_id").agg(F.max((F.col("hospital_expire_flag") == 1).cast("double")).alias("died")))
    model, labelled = trends.fit_risk_model(trends.stay_vital_features(decoded), outcomes)
    run = run_dir(spark, "vital-risk")
    query = jobs.vital_risk_stream(streams.message_stream(spark, folder), model, f"{run}/table",
                                   f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = read_current(spark, f"{run}/table", ["icustay_id"], jobs.RISK_SCHEMA)
    known = labelled.select("icustay_id", "died", "side")
    return current.join(known, "icustay_id", "left").select(
        "icustay_id", "subject_id", "hadm_id", "readings", "alert_share", "hr_mean", "sbp_mean", "died",
        "side", "risk_probability", "risk_level")
