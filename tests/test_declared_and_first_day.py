"""Declared loads of whole extract files, labs before discharge, and the first-day mortality model."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

from pyspark.sql import functions as F

from clinspark.operators import declared, first_day
from clinspark.operators.model import roc_auc, train_test_split
from clinspark.plans import declared as jobs, icu
from clinspark.session import fresh_database
from clinspark.sources.schemas import declared_schema_of


def _python_records(rows, name):
    """The records of all files of a table by Python's own CSV reader."""
    width = len(declared_schema_of(name))
    for path, content in rows:
        if path.rsplit("/", 1)[-1] == f"{name.upper()}.csv":
            for record in list(csv.reader(io.StringIO(content, newline="")))[1:]:
                yield tuple((v or None) for v in (record + [None] * width)[:width])


def test_records_equal_those_of_a_plain_csv_reader(spark, sf001):
    files = spark.read.parquet(f"{sf001}/extract_files.parquet")
    rows = [(r.file_path, r.content) for r in files.collect()]
    for name in declared.LOADED_TABLES:
        got = Counter(tuple(r) for r in declared.file_records(files, name).collect())
        assert got == Counter(_python_records(rows, name)) and got


LABS = """ROW_ID,SUBJECT_ID,HADM_ID,ITEMID,CHARTTIME,VALUE,VALUENUM,VALUEUOM,FLAG
1,10,7,50,2101-01-01 10:00:00,"a ""quoted"", value
over two lines",1.5,mg,abnormal
2,10,7,50,2101-01-01 10:00:00, Low ,x,mg
3,10,7,50,2101-01-03 10:00:00,late,2,mg,
4,10,,50,2101-01-01 09:00:00,no admission,2,mg,
5,10,7,51,2101-13-01 09:00:00,bad time,2,mg,
5.5,10,7,51,2101-01-02 00:00:00,,,,
"""


def _lab_files(spark):
    # Made-up lab results.
    return spark.createDataFrame([("a/LABEVENTS.csv", LABS), ("a/labevents.csv", LABS), ("LABEVENTS.csv", LABS.split("\n")[0])],
                                 "file_path string, content string")


def test_declared_load_counts_and_stores(spark):
    database = fresh_database(spark, "declared_test")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in declared.load_declared(spark, _lab_files(spark), database).collect()}
    assert report["labevents", "row_id"] == (6, 5, 1)
    assert report["labevents", "charttime"] == (6, 5, 1)
    assert report["labevents", "valuenum"] == (6, 4, 1)
    assert report["labevents", "flag"] == (6, 1, 0)
    assert report["patients", "dob"] == (0, 0, 0)
    stored = spark.table(f"{database}.labevents")
    assert stored.schema["charttime"].dataType.simpleString() == "timestamp" and stored.count() == 6
    declared.load_declared(spark, _lab_files(spark), database)
    assert spark.table(f"{database}.labevents").count() == 12


def test_load_of_no_files(spark):
    report = declared.load_declared(spark, _lab_files(spark).limit(0), fresh_database(spark, "declared_test"))
    assert {tuple(r)[2:] for r in report.collect()} == {(0, 0, 0)}


def test_last_results_before_discharge(spark):
    adm = spark.createDataFrame([(7, "1/1/2101 9:00"), (7, "1/2/2101 0:00"), (7, "soon"), (8, None)], "hadm_id long, dischtime string")
    got = declared.last_results_before_discharge(declared.typed_records(_lab_files(spark), "labevents"), adm).collect()
    found = {r.itemid: (r.row_id, r.value, r.valuenum, r.flag) for r in got}
    assert found == {50: (2, " Low ", None, None), 51: (None, None, None, None)} and len(got) == 2


def test_discharge_times_are_not_broadcast(spark):
    adm = spark.createDataFrame([(7, "1/1/2101 9:00")], "hadm_id long, dischtime string")
    got = declared.last_results_before_discharge(declared.typed_records(_lab_files(spark), "labevents"), adm)
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_discharge_labs_equal_a_plain_search(spark, sf001):
    def time(text, pattern):
        try:
            return dt.datetime.strptime(text, pattern)
        except (TypeError, ValueError):
            return None

    files = [(r.file_path, r.content) for r in spark.read.parquet(f"{sf001}/extract_files.parquet").collect()]
    left, want = {}, {}
    for r in spark.read.parquet(f"{sf001}/admissions.parquet").select("hadm_id", "dischtime").collect():
        at = time(r.dischtime, "%m/%d/%Y %H:%M")
        if at:
            left[r.hadm_id] = max(at, left.get(r.hadm_id, at))
    for r in _python_records(files, "labevents"):
        at = time(r[4], "%Y-%m-%d %H:%M:%S")
        if r[2] and r[3] and at and int(r[2]) in left and at <= left[int(r[2])]:
            key = int(r[2]), int(r[3])
            want[key] = max(want.get(key, (at, 0)), (at, int(r[0])))
    got = {(r.hadm_id, r.itemid): r.row_id for r in jobs.discharge_labs(spark, sf001).collect()}
    assert got == {key: row for key, (_, row) in want.items()} and got


def test_mortality_model_finds_a_planted_signal(spark):
    # Invented stays: exactly those with a mean heart rate above 90 die; every ninth has no readings.
    rate = F.when(F.col("id") % 9 != 0, 60 + F.pmod(F.xxhash64("id"), F.lit(61)).cast("double"))
    stays = spark.range(3000).select(
        F.col("id").alias("row_id"), (F.col("id") / 2).cast("long").alias("subject_id"), F.lit(50.0).alias("approx_age"),
        *[(rate if c.startswith("heart") and not c.endswith("readings") else F.lit(None).cast("double")).alias(c) for c in first_day.VITAL_COLUMNS],
    ).withColumn(first_day.LABEL, F.coalesce(F.col("heart_rate_mean") > 90, F.lit(False)).cast("int"))
    train, test = train_test_split(stays, key="subject_id")
    scored = first_day.predict_mortality(first_day.fit_mortality_model(train), test)
    assert scored.count() == test.count() and scored.join(train, "subject_id").count() == 0
    measured = scored.join(stays.where("heart_rate_mean IS NOT NULL").select("row_id"), "row_id")
    assert roc_auc(measured, label_col=first_day.LABEL).first()["auc"] > 0.9
    survivors = first_day.fit_mortality_model(train.where(f"{first_day.LABEL} = 0"))
    assert {r.probability for r in first_day.predict_mortality(survivors, test).collect()} == {0.0}


def test_mortality_job_scores_held_out_stays(spark, sf001):
    rows = icu.icu_mortality_model_job(spark, sf001).collect()
    assert rows and all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in rows)
    assert len({r.row_id for r in rows}) == len(rows)
