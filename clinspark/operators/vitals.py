"""Vital-sign alerts and charted-measurement summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.numeric import is_number, rounded_percentage
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.sequences import gap_episodes, hourly_last_values

# Alert rules: (itemid, lower limit, upper limit, alert label). A reading
# strictly below the lower or above the upper limit raises the alert; the
# limits themselves are normal.
HEART_RATE_ITEM = 220045
SYSTOLIC_BP_ITEM = 220179
ALERT_RULES = [
    (HEART_RATE_ITEM, 40.0, 120.0, "Heart Rate Alert"),
    (SYSTOLIC_BP_ITEM, 90.0, 180.0, "Systolic BP Alert"),
]
OK_LABEL = "OK"
VITAL_ITEMS = [rule[0] for rule in ALERT_RULES]
POINT_MEASUREMENT = "vital_signs_alerts"


def rule_fires(item_col, value_col, rule) -> "F.Column":
    """True when the row is the rule's item and its value is strictly outside the limits."""
    itemid, low, high, _ = rule
    v = F.col(value_col)
    return ((F.col(item_col) == itemid) & is_number(value_col) & ((v < low) | (v > high)))


def alert_label(item_col: str = "itemid", value_col: str = "valuenum", rules=ALERT_RULES):
    """Alert text of the first rule that fires, else ``OK``; NULL/NaN never fire."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule_fires(item_col, value_col, rule), F.lit(False))
        expr = F.when(cond, rule[3]) if expr is None else expr.when(cond, rule[3])
    return expr.otherwise(OK_LABEL)


def is_alert(item_col: str = "itemid", value_col: str = "valuenum", rules=ALERT_RULES):
    """True when any rule fires (NULL-safe)."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.coalesce(rule_fires(item_col, value_col, rule), F.lit(False))
    return cond


def vital_alerts(df: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """Every row with an ``alert`` column; no row is dropped."""
    return df.withColumn("alert", alert_label(rules=rules))


def alert_points(alerts: DataFrame, time_col: str = "charttime") -> DataFrame:
    """Time-series points of labelled rows, ``OK`` included, stamped with event time.

    Rows with NULL itemid or NULL/NaN valuenum give no point.
    """
    kept = alerts.filter(F.col("itemid").isNotNull() & is_number("valuenum"))
    cols = [F.lit(POINT_MEASUREMENT).alias("measurement")]
    if "row_id" in alerts.columns:
        cols.append(F.col("row_id"))
    cols += [F.col("subject_id"), F.col("itemid"), F.col("valuenum"), F.col("alert"),
             F.col(time_col).alias("time")]
    return kept.select(*cols)


def vital_readings(chart: DataFrame) -> DataFrame:
    """Distinct heart rate and systolic pressure rows with a numeric value."""
    c = chart.select("row_id", "subject_id", "icustay_id", "itemid", "valuenum")
    # Filtering first is equivalent (copies are identical) and de-duplicates fewer rows.
    return distinct_rows(c.filter(F.col("itemid").isin(VITAL_ITEMS) & is_number("valuenum")))


def vital_alert_counts_by_patient(chart: DataFrame) -> DataFrame:
    """Per patient: vital readings, heart-rate alerts and blood-pressure alerts."""
    r = vital_readings(chart)
    hr, bp = ALERT_RULES
    return (r.groupBy("subject_id")
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.count_if(rule_fires("itemid", "valuenum", hr)).alias("heart_rate_alerts"),
                  F.count_if(rule_fires("itemid", "valuenum", bp)).alias("bp_alerts")))


def alert_rate_by_careunit(chart: DataFrame, icu: DataFrame) -> DataFrame:
    """Share of vital readings that were alerts per first ICU care unit.

    Readings are counted per ICU stay first (map-side combine), so a stay
    with a very large number of readings becomes one row before the join.
    """
    per_stay = (vital_readings(chart).filter(F.col("icustay_id").isNotNull())
                .groupBy("icustay_id")
                .agg(F.count(F.lit(1)).alias("_readings"), F.count_if(is_alert()).alias("_alerts")))
    stays = icu.filter(F.col("icustay_id").isNotNull()).select("icustay_id", "first_careunit")
    return (per_stay.join(stays, "icustay_id", "inner")
                    .groupBy("first_careunit")
                    .agg(F.sum("_readings").alias("readings"), F.sum("_alerts").alias("alerts"))
                    .withColumn("alert_rate_percentage", rounded_percentage("alerts", "readings")))


def stay_vital_summary(chart: DataFrame) -> DataFrame:
    """Per ICU stay and item: rows, numeric readings, and min/max/mean of the readings."""
    c = chart.select("row_id", "icustay_id", "itemid", "valuenum")
    c = distinct_rows(c.filter(F.col("icustay_id").isNotNull() & F.col("itemid").isNotNull()))
    v = F.when(is_number("valuenum"), F.col("valuenum"))
    return (c.groupBy("icustay_id", "itemid")
             .agg(F.count(F.lit(1)).alias("rows"), F.count(v).alias("readings"),
                  F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                  F.avg(v).alias("mean_value")))


def readings_per_item(chart: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, numeric readings and distinct patients per charted dictionary item."""
    c = distinct_rows(chart.select("row_id", "subject_id", "itemid", "valuenum"))
    per_item = (c.groupBy("itemid", "subject_id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(is_number("valuenum")).alias("_num"))
                 .groupBy("itemid")
                 .agg(F.sum("_rows").alias("rows"), F.sum("_num").alias("numeric_readings"),
                      F.count("subject_id").alias("patients")))
    labels = items.groupBy("itemid").agg(F.min("label").alias("label"))
    return per_item.join(labels, "itemid", "inner").select(
        "itemid", "label", "rows", "numeric_readings", "patients")


def alert_episodes(chart: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Out-of-range vital readings of each ICU stay grouped into alert episodes.

    An episode is a maximal run of a stay's alert readings of one item in
    which each reading is at most ``gap_minutes`` after the previous one.
    """
    c = chart.select("row_id", "icustay_id", "itemid", "charttime", "valuenum")
    alerts = distinct_rows(c.filter(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull()
                                    & is_alert()))
    return gap_episodes(alerts, ["icustay_id", "itemid"], "charttime", "valuenum",
                        gap_seconds=gap_minutes * 60).select(
        "icustay_id", "itemid", "episode_start", "episode_end", "readings", "min_value", "max_value")


def icu_hourly_vitals(chart: DataFrame) -> DataFrame:
    """Heart rate and systolic pressure of each ICU stay, hour by hour without gaps."""
    readings = (chart.select("icustay_id", "itemid", "charttime", "row_id", "valuenum")
                .filter(F.col("icustay_id").isNotNull() & F.col("itemid").isin(VITAL_ITEMS) & is_number("valuenum")))
    return hourly_last_values(readings, "icustay_id", "charttime", "row_id", "valuenum",
                              {"heart_rate": F.col("itemid") == HEART_RATE_ITEM, "systolic_bp": F.col("itemid") == SYSTOLIC_BP_ITEM})
