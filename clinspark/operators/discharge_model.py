"""Who comes back within 30 days: a model that looks at a patient at discharge.

Its features come from the admission itself, the moves between wards and the lab results up
to the discharge; nothing that is known only later is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from clinspark.functions.times import days_between
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.readmission import READMISSION_DAYS, next_admission

LABEL = "readmission_label"
KINDS = ("EMERGENCY", "ELECTIVE", "URGENT", "NEWBORN")
FEATURES = ["had_abnormal_lab", "abnormal_labs", "labs", "had_transfer", "transfers", "stay_days", "stay_unknown", *(f"is_{k.lower()}" for k in KINDS)]


def _until_discharge(events: DataFrame, time_col: str, left: DataFrame, counts: dict, parts: int = 16) -> DataFrame:
    """Counts of an admission's events up to its discharge; an admission with very many is spread over ``parts`` join keys."""
    known = (distinct_rows(events.where(f"hadm_id IS NOT NULL AND {time_col} IS NOT NULL"))
             .withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(parts)).cast("int")))
    ends = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (known.join(ends.hint("merge"), ["hadm_id", "part"]).where(F.col("discharged").isNull() | (F.col(time_col) <= F.col("discharged")))
            .groupBy("hadm_id").agg(*[value.alias(name) for name, value in counts.items()]))


def discharge_features(adm: DataFrame, transfers: DataFrame, labs: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """One labelled row per admission with a ``row_id`` and ``subject_id``; tables have typed times.

    An admission without readable times, lab results or transfers has zeros in their place and
    ``stay_unknown`` 1. Results without ``hadm_id`` belong to no admission.
    """
    labelled = (next_admission(distinct_rows(adm.where("row_id IS NOT NULL").select("row_id", "subject_id", "hadm_id", "admittime", "dischtime", "admission_type")))
                .where("subject_id IS NOT NULL")
                .withColumn(LABEL, F.coalesce(days_between("dischtime", "next_admission_time").between(0, days), F.lit(False)).cast("int")))
    left = adm.where("hadm_id IS NOT NULL").groupBy("hadm_id").agg(F.max("dischtime").alias("discharged"))
    tested = _until_discharge(labs.select("row_id", "hadm_id", "charttime", "flag"), "charttime", left,
                              {"labs": F.count("*"), "abnormal_labs": F.count_if(F.col("flag") == "abnormal")})
    moved = _until_discharge(transfers.where("eventtype = 'transfer'").select("row_id", "hadm_id", "intime"), "intime", left, {"transfers": F.count("*")})
    joined = labelled.join(tested, "hadm_id", "left").join(moved, "hadm_id", "left").fillna(0, ["labs", "abnormal_labs", "transfers"])
    stay = F.greatest(days_between("admittime", "dischtime"), F.lit(0.0))
    kind = F.upper(F.trim("admission_type"))
    features = {"had_abnormal_lab": F.col("abnormal_labs") > 0, "abnormal_labs": F.log1p("abnormal_labs"), "labs": F.log1p("labs"),
                "had_transfer": F.col("transfers") > 0, "transfers": F.log1p("transfers"), "stay_days": F.log1p(F.coalesce(stay, F.lit(0.0))),
                "stay_unknown": stay.isNull()} | {f"is_{k.lower()}": F.coalesce(kind == k, F.lit(False)) for k in KINDS}
    return joined.select("row_id", "subject_id", "hadm_id", LABEL, *[features[name].cast("double").alias(name) for name in FEATURES])


def fit_discharge_model(train: DataFrame) -> PipelineModel:
    """Logistic regression with a light penalty, which keeps weights finite where one feature tells the label."""
    regression = LogisticRegression(labelCol=LABEL, featuresCol="features", maxIter=50, regParam=1e-3)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(train)


def predict_at_discharge(model: PipelineModel, admissions: DataFrame) -> DataFrame:
    """Probability of a readmission after every admission, and 1.0 as its prediction where it is above one half."""
    # A model of one label only knows that label.
    scores = vector_to_array("probability")
    chance = F.when(F.size(scores) > 1, F.get(scores, F.lit(1))).otherwise(0.0)
    return (model.transform(admissions).withColumn("chance", chance)
            .select("row_id", "subject_id", "hadm_id", LABEL, F.col("chance").alias("probability"), (F.col("chance") > 0.5).cast("double").alias("prediction")))
