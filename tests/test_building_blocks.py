"""Small building blocks: renames, joins, sorts, overwrite, caller writers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clinspark.operators import cohorts, joins, reports
from clinspark.session import fresh_database
from clinspark.sources.warehouse import bucketed_table, overwrite_table
from clinspark.streaming import jobs
from clinspark.streaming.messages import read_message_stream


def test_normalize_admissions(spark):
    # An admission row made up for the test.
    df = spark.createDataFrame([(1, 10, "1/2/2101 3:04", "1/3/2101 0:00")],
                               "row_id long, subject_id long, admittime string, dischtime string")
    out = cohorts.normalize_admissions(df, prefix_subject=True)
    assert out.columns == ["row_id", "admission_subject_id", "admission_admittime", "admission_dischtime"]
    assert out.first()["admission_admittime"] == dt.datetime(2101, 1, 2, 3, 4)


def test_joins_prefix_clashing_columns(spark):
    adm = spark.createDataFrame([(1, 10, 100)], "row_id long, subject_id long, hadm_id long")
    dx = spark.createDataFrame([(7, 10, 100, "4019"), (8, 10, 100, "V30")],
                               "row_id long, subject_id long, hadm_id long, icd9_code string")
    j = joins.join_diagnoses(adm, dx)
    assert j.columns == ["hadm_id", "row_id", "subject_id", "dx_row_id", "dx_subject_id", "icd9_code"]
    assert j.count() == 2


def test_bucketed_join_has_no_exchange(spark):
    db = fresh_database(spark)
    left = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"))
    right = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("b"))
    bucketed_table(left, f"{db}.l", "k", 10)
    bucketed_table(right, f"{db}.r", "k", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        j = joins.join_bucketed(spark, f"{db}.l", f"{db}.r", "k")
        plan = j._jdf.queryExecution().executedPlan().toString()
        assert j.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_overwrite_keeps_layout(spark):
    db = fresh_database(spark)
    bucketed_table(spark.range(100).withColumn("k", F.col("id") % 7), f"{db}.b", "k", 10)
    overwrite_table(spark.range(40).withColumn("k", F.col("id") % 7), f"{db}.b")
    assert spark.table(f"{db}.b").count() == 40
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {db}.b").collect()}
    assert desc["Num Buckets"] == "10"


def test_sort_report_and_first_rows(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 5.0)], "k string, m double")
    assert [r["k"] for r in reports.sort_report(df, "m", ["k"]).collect()] == ["d", "a", "b", "c"]
    assert [r["k"] for r in reports.first_rows(df, 2, [F.col("k")]).collect()] == ["a", "b"]


def test_caller_writer_receives_every_point(spark, sf0001):
    counter = spark.sparkContext.accumulator(0)

    def writer(points):
        assert 0 < len(points) <= 7
        counter.add(len(points))

    folder = sf0001
    stream = read_message_stream(spark, folder, kind="parquet", file_name="vital_messages.parquet")
    q = jobs.write_alert_points(stream, writer, tempfile.mkdtemp(prefix="writer-ck-"), available_now=True,
                                buffer_size=7)
    q.awaitTermination()
    msgs = spark.read.parquet(os.path.join(folder, "vital_messages.parquet"))
    from clinspark.streaming.messages import decode_vitals
    assert counter.value == jobs.alert_points_from_messages(decode_vitals(msgs)).count()


def test_smallest_rows_equals_sorted_limit(spark):
    import random
    rnd = random.Random(4)
    ids = [rnd.randint(0, 10 ** 9) for _ in range(3000)] + [5, 5, 5, 77, 77] + [None, None]
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "row_id long, v string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    ordered = sorted([tuple(r) for r in df.collect()], key=key)
    for n in (0, 1, 3, 4, 6, 500, 2999, 3005, 3006, 3007, 5000):
        got = sorted([tuple(r) for r in reports.smallest_rows(df, "row_id", n, buckets=16).collect()], key=key)
        assert got == ordered[:n], n


def test_command_line_runner_writes_a_job_result(spark, sf0001):
    from clinspark.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    main(["icu.careunit_changes", sf0001, "--output", out])
    from clinspark.plans import icu
    assert spark.read.parquet(out).count() == icu.careunit_changes(spark, sf0001).count()
