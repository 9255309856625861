"""Trend anomalies, short-term forecasts and risk scores from vital-sign series.

All three start from hourly summaries per (ICU stay, item), an aggregation
that combines partially before its shuffle, so a stay with very many
readings becomes one row per hour. Later windows run over those hourly rows,
whose number per stay is bounded by the length of the stay.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.functions.numeric import floor_div, is_number
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.model import patient_split
from clinspark.operators.vitals import (ALERT_RULES, HEART_RATE_ITEM, OK_LABEL, SYSTOLIC_BP_ITEM,
                                        VITAL_ITEMS, is_alert)
from clinspark.session import shared_dir

SECONDS_PER_HOUR = 3600


def hourly_vitals(readings: DataFrame, items=VITAL_ITEMS) -> DataFrame:
    """Mean and count of numeric readings per (icustay_id, itemid, hour).

    Input columns: icustay_id, itemid, charttime, valuenum. ``hour`` is hours
    since the epoch (UTC); ``hour_start`` its timestamp.
    """
    r = readings.filter(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull()
                        & F.col("itemid").isin(items) & is_number("valuenum"))
    hour = floor_div(F.unix_seconds("charttime"), F.lit(SECONDS_PER_HOUR))
    return (r.groupBy("icustay_id", "itemid", hour.alias("hour"))
             .agg(F.avg("valuenum").alias("hourly_mean"), F.count(F.lit(1)).alias("readings"))
             .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)))


def chart_readings(chart: DataFrame) -> DataFrame:
    """Distinct charted rows with the columns the trend jobs use."""
    return distinct_rows(chart.select("row_id", "icustay_id", "itemid", "charttime", "valuenum"))


def trend_anomalies(hourly: DataFrame, baseline_hours: int = 6, min_baseline: int = 3,
                    threshold: float = 3.0) -> DataFrame:
    """Hours whose mean departs from the preceding hours' baseline by ``threshold`` deviations.

    The baseline of hour h is the hourly means of hours h-baseline_hours to
    h-1 of the same stay and item (at least ``min_baseline`` of them, with a
    positive standard deviation). z = (mean - baseline mean) / baseline sd.
    """
    w = (Window.partitionBy("icustay_id", "itemid").orderBy("hour")
         .rangeBetween(-baseline_hours, -1))
    scored = (hourly.withColumn("baseline_mean", F.avg("hourly_mean").over(w))
                    .withColumn("baseline_std", F.stddev_samp("hourly_mean").over(w))
                    .withColumn("baseline_hours", F.count("hourly_mean").over(w)))
    z = (F.col("hourly_mean") - F.col("baseline_mean")) / F.col("baseline_std")
    return (scored.filter((F.col("baseline_hours") >= min_baseline) & (F.col("baseline_std") > 0))
                  .withColumn("z_score", z)
                  .filter(F.abs(F.col("z_score")) >= threshold)
                  .withColumn("direction", F.when(F.col("z_score") > 0, "rising").otherwise("falling"))
                  .select("icustay_id", "itemid", "hour_start", "hourly_mean", "readings", "baseline_mean",
                          "baseline_std", "z_score", "direction"))


def _forecast_label(item_col: str, value_col: str):
    expr = None
    for itemid, low, high, label in ALERT_RULES:
        cond = (F.col(item_col) == itemid) & ((F.col(value_col) < low) | (F.col(value_col) > high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OK_LABEL)


def linear_forecast(hourly: DataFrame, history_hours: int = 24, horizon_hours: int = 6,
                    min_points: int = 3) -> DataFrame:
    """Least-squares line through each series' last ``history_hours`` hourly means, extrapolated.

    The fit uses sums (n, sum x, sum y, sum xx, sum xy) per series, computed
    by aggregation; ``forecast_alert`` applies the alert limits to the value
    forecast ``horizon_hours`` after the last hour.
    """
    keys = ["icustay_id", "itemid"]
    last = hourly.groupBy(*keys).agg(F.max("hour").alias("last_hour"))
    recent = (hourly.join(last, keys, "inner")
                    .filter(F.col("hour") > F.col("last_hour") - history_hours)
                    .withColumn("x", (F.col("hour") - F.col("last_hour")).cast("double")))
    fit = (recent.groupBy(*keys, "last_hour")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("hourly_mean").alias("sy"),
                      F.sum(F.col("x") * F.col("x")).alias("sxx"),
                      F.sum(F.col("x") * F.col("hourly_mean")).alias("sxy"),
                      F.max_by("hourly_mean", "hour").alias("last_value")))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    out = (fit.filter((F.col("n") >= min_points) & (den != 0))
              .withColumn("slope_per_hour", slope)
              .withColumn("intercept", (F.col("sy") - F.col("slope_per_hour") * F.col("sx")) / F.col("n"))
              .withColumn("forecast_value", F.col("intercept") + F.col("slope_per_hour") * horizon_hours)
              .withColumn("forecast_time",
                          F.timestamp_seconds((F.col("last_hour") + horizon_hours) * SECONDS_PER_HOUR))
              .withColumn("last_hour_start", F.timestamp_seconds(F.col("last_hour") * SECONDS_PER_HOUR)))
    return out.select(*keys, "last_hour_start", "last_value", F.col("n").alias("hours_used"),
                      "slope_per_hour", "forecast_time", "forecast_value",
                      _forecast_label("itemid", "forecast_value").alias("forecast_alert"))


# Values used for a stay that has no reading of an item: typical adult values.
TYPICAL_VALUES = {"hr_mean": 80.0, "hr_min": 80.0, "hr_max": 80.0,
                  "sbp_mean": 120.0, "sbp_min": 120.0, "sbp_max": 120.0}
RISK_FEATURES = ["hr_mean", "hr_min", "hr_max", "sbp_mean", "sbp_min", "sbp_max", "alert_share"]
# Risk levels by probability of in-hospital death: (lower bound, level), highest first.
RISK_LEVELS = [(0.5, "high"), (0.2, "medium"), (0.0, "low")]


def stay_feature_aggregates():
    """Aggregate columns of the per-stay features (usable in batch and streaming aggregations)."""
    hr = F.when(F.col("itemid") == HEART_RATE_ITEM, F.col("valuenum"))
    sbp = F.when(F.col("itemid") == SYSTOLIC_BP_ITEM, F.col("valuenum"))
    return [F.max("subject_id").alias("subject_id"), F.max("hadm_id").alias("hadm_id"),
            F.count(F.lit(1)).alias("readings"), F.count_if(is_alert()).alias("alerts"),
            F.avg(hr).alias("hr_mean"), F.min(hr).alias("hr_min"), F.max(hr).alias("hr_max"),
            F.avg(sbp).alias("sbp_mean"), F.min(sbp).alias("sbp_min"), F.max(sbp).alias("sbp_max")]


def vital_rows(readings: DataFrame) -> DataFrame:
    """Heart rate and systolic pressure readings with a numeric value and an ICU stay."""
    return readings.filter(F.col("icustay_id").isNotNull() & F.col("itemid").isin(VITAL_ITEMS)
                           & is_number("valuenum"))


def finish_features(feats: DataFrame) -> DataFrame:
    """Alert share and typical values for a stay without readings of an item."""
    return (feats.withColumn("alert_share", F.col("alerts") / F.col("readings"))
                 .drop("alerts").fillna(TYPICAL_VALUES))


def stay_vital_features(readings: DataFrame) -> DataFrame:
    """Per ICU stay: its patient and admission, reading count, alert share and HR/SBP statistics."""
    return finish_features(vital_rows(readings).groupBy("icustay_id").agg(*stay_feature_aggregates()))


def fit_risk_model(features: DataFrame, outcomes: DataFrame, seed: int = 42, max_iter: int = 50):
    """Fit in-hospital death on train-side patients' stays.

    ``outcomes``: (hadm_id, died) with one row per admission. Returns the
    fitted model and the labelled stays with their ``side``.
    """
    shared_dir(features.sparkSession)
    # One row per stay: written once so fitting and scoring do not recompute it.
    data = patient_split(features.join(outcomes, "hadm_id", "left"), seed=seed).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="died", maxIter=max_iter, regParam=0.01)
    train = data.filter((F.col("side") == "train") & F.col("died").isNotNull())
    return Pipeline(stages=[assembler, lr]).fit(train), data


def score_risk(model, features: DataFrame) -> DataFrame:
    """Add ``risk_probability`` and ``risk_level`` to per-stay features."""
    scored = model.transform(features).withColumn("risk_probability", vector_to_array("probability")[1])
    level = None
    for bound, name in RISK_LEVELS:
        cond = F.col("risk_probability") >= bound
        level = F.when(cond, name) if level is None else level.when(cond, name)
    return scored.withColumn("risk_level", level).drop("features", "rawPrediction", "probability",
                                                        "prediction")


def risk_scores(features: DataFrame, outcomes: DataFrame, seed: int = 42, max_iter: int = 50) -> DataFrame:
    """Fit on train-side patients and score every stay (``side``, ``died``, risk columns)."""
    model, data = fit_risk_model(features, outcomes, seed, max_iter)
    return score_risk(model, data)
