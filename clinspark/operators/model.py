"""Thirty-day readmission model: training rows, split, encoding, fit, scoring, AUC."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.functions.times import age_at_admission, days_between, parse_extract_time
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.readmission import READMISSION_DAYS, next_admission

log = logging.getLogger(__name__)

CATEGORY_COLUMNS = ["gender", "admission_type"]
FEATURE_COLUMNS = ["approx_age", "gender_index", "admission_type_index"]
LABEL = "readmission_label"
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def readmission_dataset(adm: DataFrame, pat: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Training rows: one per (admission row, patient row) pair with a known age.

    Copies count once in each table. Columns: row_id, hadm_id, subject_id,
    readmission_label, gender, admission_type, approx_age.
    """
    a = next_admission(distinct_rows(adm.select(
        "row_id", "subject_id", "hadm_id", parse_extract_time("admittime").alias("admittime"),
        parse_extract_time("dischtime").alias("dischtime"), "admission_type")))
    gap = days_between("dischtime", "next_admission_time")
    a = a.withColumn(LABEL, F.when(gap.between(0, days), 1).otherwise(0))
    p = distinct_rows(pat.select(F.col("row_id").alias("patient_row_id"), "subject_id", "gender", "dob"),
                      "patient_row_id")
    j = a.join(p, "subject_id", "inner")
    j = j.withColumn("approx_age", age_at_admission(parse_extract_time("dob"), "admittime"))
    return (j.filter(F.col("approx_age").isNotNull())
             .select("row_id", "hadm_id", "subject_id", LABEL, "gender", "admission_type", "approx_age"))


def patient_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                  key: str = "subject_id") -> DataFrame:
    """Add ``side`` ('train'/'test') from a seeded hash of ``key``.

    All rows of one key share a side, and the side depends only on the key
    and the seed, not on partitioning or row order.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return df.withColumn("side", F.when(bucket < int(round(test_fraction * 10000)), "test").otherwise("train"))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SPLIT_SEED):
    """Seeded random split by row (train, test).

    Each partition is sampled on its own, so the input should be
    materialised (checkpointed or cached) for the two sides to stay disjoint
    and complete when stages are recomputed.
    """
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SPLIT_SEED, key: str | None = None):
    """(train, test) by row at random, or, with ``key``, by a seeded hash of the key.

    The keyed split keeps all rows of one key on one side and does not
    depend on partitioning or row order.
    """
    if key is None:
        return random_split(df, weights, seed)
    sided = patient_split(df, seed=seed, test_fraction=weights[1] / sum(weights), key=key)
    return (sided.filter(F.col("side") == "train").drop("side"),
            sided.filter(F.col("side") == "test").drop("side"))


def category_indexes(df: DataFrame, cols=CATEGORY_COLUMNS) -> DataFrame:
    """Index of each non-NULL category value by falling frequency, ties by value.

    This is the order ``StringIndexer(stringOrderType='frequencyDesc')`` uses.
    The window runs over the distinct values of a categorical column.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols])
    out = (df.select(F.explode(values).alias("v")).select("v.*").filter(F.col("category").isNotNull())
             .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return out.withColumn("category_index", (F.row_number().over(w) - 1).cast("double")).select(
        "column_name", "category", "frequency", "category_index")


def readmission_estimator(max_iter: int = 10, handle_invalid: str = "skip") -> Pipeline:
    """Category indexing, feature assembly and logistic regression.

    Defaults of the regression apply: intercept, standardized features and
    no penalty. Rows with a category unseen in training are skipped
    (``handle_invalid="error"`` fails instead, ``"keep"`` gives them an extra index).
    """
    indexer = StringIndexer(inputCols=CATEGORY_COLUMNS,
                            outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter,
                            fitIntercept=True, standardization=True, regParam=0.0)
    return Pipeline(stages=[indexer, assembler, lr])


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows the model can use: non-NULL categories and age, numeric label."""
    return (df.filter(F.col("gender").isNotNull() & F.col("admission_type").isNotNull())
              .withColumn(LABEL, F.col(LABEL).cast("double")))


def fit_readmission_model(train: DataFrame, max_iter: int = 10) -> PipelineModel:
    """Fit the estimator on training rows, cached for the iterations and released after."""
    cached = train.persist()
    try:
        return readmission_estimator(max_iter).fit(cached)
    finally:
        cached.unpersist()


def predict_readmission(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Scores: row_id, hadm_id, label, prediction (threshold 0.5) and probability of 1."""
    scored = model.transform(df)
    return scored.select(
        "row_id", "hadm_id", F.col(LABEL).cast("int").alias(LABEL),
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"))


def roc_auc(scored: DataFrame, score_col: str = "probability", label_col: str = LABEL) -> DataFrame:
    """Area under the ROC curve (exact: one curve point per distinct score).

    One row: auc (NULL when only one class is present), rows, positives.
    """
    spark = scored.sparkSession
    counts = scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.sum(F.col(label_col).cast("long")).alias("positives")).first()
    rows, positives = int(counts["rows"]), int(counts["positives"] or 0)
    auc = None
    if 0 < positives < rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                                     F.col(label_col).cast("double").alias(label_col))))
    return spark.createDataFrame([(auc, rows, positives)], "auc double, rows bigint, positives bigint")


def train_and_score(train: DataFrame, test: DataFrame, max_iter: int = 10) -> DataFrame:
    """Fit on ``train`` and score ``test`` (rows with unseen categories are skipped)."""
    model = fit_readmission_model(train, max_iter)
    return predict_readmission(model, test)


def report(predictions: DataFrame, preview_rows: int = 5) -> float | None:
    """Log the AUC and a preview of predictions; return the AUC."""
    auc = roc_auc(predictions).first()["auc"]
    log.info("readmission model: area under ROC = %s", auc)
    for row in predictions.take(preview_rows):
        log.info("prediction preview: %s", row.asDict())
    return auc
