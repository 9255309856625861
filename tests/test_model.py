"""Readmission model pieces: split, category indexes, planted signal, AUC."""

from __future__ import annotations

import random

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from clinspark.operators import model


def test_patient_split_is_by_patient_and_stable(spark):
    rows = [(i, i // 3, "F", "EMERGENCY", 1, 50.0) for i in range(30000)]
    df = spark.createDataFrame(rows, "row_id long, subject_id long, gender string, admission_type string, "
                                     "readmission_label int, approx_age double")
    a = model.patient_split(df)
    b = model.patient_split(df.repartition(7, "row_id"))
    sides_a = {r["row_id"]: r["side"] for r in a.collect()}
    sides_b = {r["row_id"]: r["side"] for r in b.collect()}
    assert sides_a == sides_b
    per_subject = a.groupBy("subject_id").agg(F.countDistinct("side").alias("n"))
    assert per_subject.filter("n > 1").count() == 0
    share = a.filter("side = 'test'").select("subject_id").distinct().count() / 10000
    assert 0.18 <= share <= 0.22


def test_category_indexes_follow_frequency_then_value(spark):
    df = spark.createDataFrame([("M",), ("F",), ("Z",), ("Z",), (None,)], "gender string") \
        .withColumn("admission_type", F.lit("EMERGENCY"))
    got = {(r["column_name"], r["category"]): (r["frequency"], r["category_index"])
           for r in model.category_indexes(df).collect()}
    assert got[("gender", "Z")] == (2, 0.0)
    assert got[("gender", "F")] == (1, 1.0)
    assert got[("gender", "M")] == (1, 2.0)
    assert ("gender", None) not in got
    fitted = StringIndexer(inputCol="gender", outputCol="i", stringOrderType="frequencyDesc",
                           handleInvalid="skip").fit(df)
    assert list(fitted.labels) == ["Z", "F", "M"]


def test_model_recovers_a_planted_signal(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        age = rnd.uniform(20, 90)
        label = 1 if age + rnd.gauss(0, 5) > 70 else 0
        rows.append((i, i, label, rnd.choice(["M", "F"]), rnd.choice(["EMERGENCY", "ELECTIVE"]), age))
    df = spark.createDataFrame(rows, "row_id long, hadm_id long, readmission_label int, gender string, "
                                     "admission_type string, approx_age double")
    train, test = model.random_split(model.usable_rows(df))
    scored = model.train_and_score(train, test)
    auc = model.roc_auc(scored).first()["auc"]
    assert auc > 0.9
    bad = scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                        | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    assert 0.15 < test.count() / df.count() < 0.25


def test_unseen_categories_are_left_out(spark):
    train = spark.createDataFrame([(i, i, i % 2, "M", "EMERGENCY", float(20 + i)) for i in range(50)],
                                  "row_id long, hadm_id long, readmission_label int, gender string, "
                                  "admission_type string, approx_age double")
    test = spark.createDataFrame([(100, 100, 1, "X", "EMERGENCY", 40.0), (101, 101, 0, "M", "EMERGENCY", 30.0)],
                                 train.schema)
    scored = model.train_and_score(model.usable_rows(train), model.usable_rows(test))
    assert [r["row_id"] for r in scored.collect()] == [101]


def _rank_sum_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_rank_sum_with_ties(spark):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "probability double, readmission_label int")
    got = model.roc_auc(df).first()
    assert abs(got["auc"] - _rank_sum_auc(pairs)) < 1e-9
    one_class = spark.createDataFrame([(0.3, 1), (0.6, 1)], "probability double, readmission_label int")
    assert model.roc_auc(one_class).first()["auc"] is None


def test_train_test_split_keyed_and_random(spark):
    df = spark.createDataFrame([(i, i // 4) for i in range(4000)], "row_id long, subject_id long")
    train, test = model.train_test_split(df, key="subject_id")
    assert train.count() + test.count() == 4000
    assert train.join(test, "subject_id").count() == 0
    r_train, r_test = model.train_test_split(df)
    assert r_train.count() + r_test.count() == 4000
    assert r_train.join(r_test, "row_id").count() == 0


def test_model_job_scores_a_fifth_of_rows_once(spark, sf001):
    from clinspark.plans import readmission
    scored = readmission.readmission_model_job(spark, sf001)
    n = scored.count()
    assert n == scored.select("row_id", "hadm_id").distinct().count()
    usable = model.usable_rows(readmission.readmission_dataset(spark, sf001)).count()
    assert 0.1 < n / usable < 0.3
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
