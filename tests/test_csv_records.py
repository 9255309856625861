"""CSV files cut into many blocks, against Python's own CSV reader."""

from __future__ import annotations

import csv
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from clinspark.operators import declared
from clinspark.sources.csv_records import csv_records


@pytest.fixture()
def small_blocks(spark):
    """Text files are cut into blocks of a few hundred bytes."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "300")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def _made_up_results(count, seed):
    pick = random.Random(seed)
    texts = ["plain", "", "a, b", 'say ""x""', "two\nlines", "\n\n", "windows\r\nbreak", "é" * 30, "long\n" * 150, '"', "end\n"]
    for i in range(count):
        value = pick.choice(texts).replace('""', '"')
        yield [i, i % 7, i % 11, 50 + i % 3, "2101-01-01 10:00:00", value, pick.choice(["1.5", "N/A", ""]), "mg", pick.choice(["abnormal", ""])]


def test_records_equal_those_of_a_plain_reader(spark, small_blocks, tmp_path):
    head = "row_id,subject_id,hadm_id,itemid,charttime,value,valuenum,valueuom,flag".split(",")
    want = []
    for number in range(4):
        with open(tmp_path / f"lab{number}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\r\n" if number == 2 else "\n")
            writer.writerows([head, *_made_up_results(400 * (number != 3), number)])
    for path in glob.glob(str(tmp_path / "*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            want.extend(tuple(v or None for v in row) for row in list(csv.reader(file))[1:])
    records = csv_records(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert records.where("header").count() == 4
    got = declared.declared_texts(records.where("NOT header"), "labevents").collect()
    key = lambda row: [v or "" for v in row]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key) and len(got) == 1200


def test_typed_rows_equal_those_of_whole_files(spark, sf001, small_blocks, tmp_path):
    files = spark.read.parquet(os.path.join(sf001, "extract_files.parquet")).where(F.col("file_path").endswith("/TRANSFERS.csv")).limit(6)
    kept = files.collect()
    for r in kept:
        (tmp_path / f"{r['file_id']}.csv").write_bytes(r["content"].encode())
    files = spark.createDataFrame(kept, files.schema)
    got = declared.scan_declared_csv(spark, str(tmp_path), "transfers")
    want = declared.typed_records(files, "transfers")
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
