"""An ICU stay's first 24 hours, and the risk of in-hospital death they tell."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from clinspark.functions.numeric import is_number
from clinspark.functions.times import age_at_admission, parse_extract_time
from clinspark.operators.model import SPLIT_SEED, roc_auc
from clinspark.operators.vitals import HEART_RATE_ITEM, SYSTOLIC_BP_ITEM

log = logging.getLogger(__name__)

VITALS = {"heart_rate": HEART_RATE_ITEM, "systolic": SYSTOLIC_BP_ITEM}
VITAL_COLUMNS = [f"{vital}_{part}" for vital in VITALS for part in ("readings", "min", "max", "mean")]
FEATURES = ["approx_age", *VITAL_COLUMNS]
LABEL = "died_in_hospital"
# Stands for a measurement that is missing; trees can tell it from measured values.
MISSING = -1000.0


def first_day_vitals(icu: DataFrame, chart: DataFrame) -> DataFrame:
    """Count, extremes and mean of heart rate and systolic pressure in the first 24 hours of each stay that has any.

    Copies of readings are removed after the join, when only first-day readings are left.
    """
    stays = icu.select(F.col("row_id").alias("stay_row_id"), "icustay_id", "intime")
    readings = (chart.where(F.col("itemid").isin(*VITALS.values()) & is_number("valuenum") & F.col("icustay_id").isNotNull())
                .select("row_id", "icustay_id", "itemid", "charttime", "valuenum"))
    first_day = (F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("intime") + F.expr("INTERVAL 24 HOURS"))
    found = readings.join(stays, "icustay_id").where(first_day).dropDuplicates(["stay_row_id", "row_id"])
    columns = []
    for vital, item in VITALS.items():
        value = F.when(F.col("itemid") == item, F.col("valuenum"))
        columns += [F.count(value).alias(f"{vital}_readings"), F.min(value).alias(f"{vital}_min"),
                    F.max(value).alias(f"{vital}_max"), F.avg(value).alias(f"{vital}_mean")]
    return found.groupBy("stay_row_id").agg(*columns)


def first_day_features(icu: DataFrame, chart: DataFrame, adm: DataFrame, pat: DataFrame) -> DataFrame:
    """One row per ICU stay: age, first-day vital signs, and whether the patient died in hospital.

    ``died_in_hospital`` is NULL for a stay without a known admission.
    """
    born = pat.groupBy("subject_id").agg(F.min(parse_extract_time("dob")).alias("dob"))
    died = adm.groupBy("hadm_id").agg(F.max(F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False))).cast("int").alias(LABEL))
    return (icu.join(born, "subject_id", "left").join(died, "hadm_id", "left")
            .join(first_day_vitals(icu, chart).withColumnRenamed("stay_row_id", "row_id"), "row_id", "left")
            .withColumn("approx_age", age_at_admission("dob", "intime"))
            .fillna(0, [f"{vital}_readings" for vital in VITALS])
            .select("row_id", "subject_id", "icustay_id", "first_careunit", *FEATURES, LABEL))


def fit_mortality_model(train: DataFrame, trees: int = 20, depth: int = 5) -> PipelineModel:
    """A forest fitted on first-day features; trees need no scaling and bear wild outliers."""
    # Both classes are declared, so that a model of survivors alone still gives two probabilities.
    classes = {"ml_attr": {"type": "nominal", "name": LABEL, "vals": ["0", "1"]}}
    labelled = train.fillna(MISSING, FEATURES).withColumn(LABEL, F.col(LABEL).cast("double").alias(LABEL, metadata=classes))
    forest = RandomForestClassifier(labelCol=LABEL, numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=SPLIT_SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)


def predict_mortality(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """Probability of in-hospital death of every stay, and 1.0 as its prediction where it is above one half."""
    scored = model.transform(stays.fillna(MISSING, FEATURES)).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("row_id", "subject_id", LABEL, F.col("chance").alias("probability"),
                         (F.col("chance") > 0.5).cast("double").alias("prediction"))


def report_mortality(scored: DataFrame) -> None:
    """Log accuracy and area under the ROC curve of scored stays."""
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
    log.info("in-hospital death: accuracy %s, area under ROC %s", accuracy, roc_auc(scored, label_col=LABEL).first()["auc"])
