"""Ingestion, stored tables, bucketed copies and merges."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clinspark.operators import ingest
from clinspark.plans import diagnoses, icu, warehouse
from clinspark.session import fresh_database, run_dir
from clinspark.sources.warehouse import bucketed_table, materialize, merge_into
from tests.oracle import spark_rows


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((len(rows) + 1, path, i, line))
    return spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")


# Extract files made up for the test, with odd lines (short, quoted, blank fields).
FILES = {
    "x/b1/PATIENTS.csv": ["ROW_ID,SUBJECT_ID,GENDER,DOB,FLAG,SCORE", "1,10,M,2101-01-05,1,",
                          "2,11,F,,0,2.5", "3,12,f", '4,13,"M,X",2101-2-3,yes,1e3'],
    "x/b1/notes.txt": ["not,a,csv"],
    "x/b2_late/PATIENTS.csv": ["ROW_ID,SUBJECT_ID,GENDER,DOB,FLAG,SCORE,DOD_SOURCE", "5,14,M,2101-01-06,0,1.5,HOSP"],
    "x/b1/SERVICES.CSV": ["A,B", "1,2"],
}


def test_infer_column_types(spark):
    types = ingest.infer_column_types(_lines(spark, FILES))
    got = {(r["file_path"], r["column_name"]): r["inferred_type"] for r in types.collect()}
    p = "x/b1/PATIENTS.csv"
    assert got[(p, "ROW_ID")] == "BOOLEAN"          # the value 1 is a boolean word
    assert got[(p, "SUBJECT_ID")] == "INTEGER"
    assert got[(p, "GENDER")] == "TEXT"
    assert got[(p, "DOB")] == "DATE"
    assert got[(p, "FLAG")] == "BOOLEAN"
    assert got[(p, "SCORE")] == "REAL"
    assert ("x/b1/SERVICES.CSV", "A") not in got    # suffix is case-sensitive
    assert got[("x/b2_late/PATIENTS.csv", "DOD_SOURCE")] == "TEXT"


def test_ingest_creates_widens_and_appends(spark):
    lines = _lines(spark, FILES)
    db = fresh_database(spark)
    report = {r["table_name"]: tuple(r)[1:] for r in ingest.ingest_lines(spark, lines, db).collect()}
    assert report == {"PATIENTS": (2, 5, 7)}
    table = spark.table(f"{db}.PATIENTS")
    assert table.columns == ["ROW_ID", "SUBJECT_ID", "GENDER", "DOB", "FLAG", "SCORE", "DOD_SOURCE"]
    rows = {r["SUBJECT_ID"]: r for r in table.collect()}
    assert rows[13]["GENDER"] == "M,X" and rows[13]["SCORE"] == 1000.0 and rows[13]["FLAG"] is True
    assert rows[12]["DOB"] is None and rows[10]["DOD_SOURCE"] is None and rows[14]["DOD_SOURCE"] == "HOSP"
    schema = ingest.describe_tables(spark, db, ["PATIENTS"]).collect()
    assert [(r["position"], r["data_type"]) for r in schema][:4] == [(1, "boolean"), (2, "bigint"),
                                                                     (3, "string"), (4, "date")]
    ingest.ingest_lines(spark, lines, db)            # loading twice appends again
    assert spark.table(f"{db}.PATIENTS").count() == 10


def test_materialize_fails_if_table_exists(spark):
    db = fresh_database(spark)
    df = spark.range(3)
    materialize(df, f"{db}.t")
    with pytest.raises(Exception):
        materialize(df, f"{db}.t")


def test_merge_is_idempotent_and_order_free(spark):
    db = fresh_database(spark)
    root = tempfile.mkdtemp(prefix="merge-")
    rows = [(1, 10, "a"), (1, 12, "b"), (2, 5, "c"), (3, 7, "d"), (3, 7, "d")]
    df = spark.createDataFrame(rows, "k long, row_id long, v string")
    one = f"{db}.one"
    merge_into(df, one, ["k"], ["row_id"], f"{root}/one")
    first = sorted(spark_rows(spark.table(one).drop("key_part")))
    merge_into(df, one, ["k"], ["row_id"], f"{root}/one")
    assert sorted(spark_rows(spark.table(one).drop("key_part"))) == first == [(1, 12, "b"), (2, 5, "c"), (3, 7, "d")]
    two = f"{db}.two"
    merge_into(df.filter("row_id >= 10"), two, ["k"], ["row_id"], f"{root}/two")
    merge_into(df.filter("row_id < 10"), two, ["k"], ["row_id"], f"{root}/two")
    assert sorted(spark_rows(spark.table(two).drop("key_part"))) == first


def test_merge_rewrites_only_the_parts_it_changes(spark):
    table, root = f"{fresh_database(spark)}.parts", run_dir(spark, "parts")
    first = spark.range(200).selectExpr("id AS k", "id AS row_id", "'old' AS v")
    merge_into(first, table, ["k"], ["row_id"], root)
    files = set(spark.table(table).inputFiles())
    merged = merge_into(spark.createDataFrame([(3, 900, "new"), (3, 2, "late")], "k long, row_id long, v string"), table, ["k"], ["row_id"], root)
    assert len(files - set(spark.table(table).inputFiles())) == 1
    assert merged.count() == 200 and [tuple(r) for r in merged.where("v != 'old'").collect()] == [(3, 900, "new")]


def test_bucket_files_follow_the_size_of_the_table(spark):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        files = {}
        for rows in (2_000, 200_000):
            name = f"{fresh_database(spark)}.sized"
            table = bucketed_table(spark.range(0, rows, 1, 8).selectExpr("id % 1000 AS k", "uuid() AS v"), name, "k", buckets=4)
            assert table.count() == rows
            files[rows] = len(table.inputFiles())
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert files[2_000] == 4 and 20 <= files[200_000] <= 80


def test_lines_are_scanned_once_for_all_tables(spark, sf001, monkeypatch):
    scans = []
    original = ingest.csv_lines
    monkeypatch.setattr(ingest, "csv_lines", lambda lines: scans.append(lines.inputFiles()) or original(lines))
    ingest.ingest_lines(spark, spark.read.parquet(f"{sf001}/extract_lines.parquet"), fresh_database(spark))
    assert sum(any("extract_lines.parquet" in f for f in files) for files in scans) == 1


def test_bucketed_reports_equal_plain_and_skip_the_join_shuffle(spark, sf001):
    db = fresh_database(spark)
    counts = {r["table_name"]: r["row_count"] for r in warehouse.write_bucketed_copies(spark, sf001, db).collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
    plain = sorted(spark_rows(diagnoses.los_by_diagnosis(spark, sf001)), key=str)
    bucketed = warehouse.los_by_diagnosis_bucketed(spark, sf001, db)
    assert sorted(spark_rows(bucketed), key=str) == plain
    assert sorted(spark_rows(warehouse.icu_readmissions_bucketed(spark, sf001, db))) == \
        sorted(spark_rows(icu.icu_readmissions(spark, sf001)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        adm = spark.table(f"{db}.admissions_bucketed")
        dx = spark.table(f"{db}.diagnoses_icd_bucketed")
        from clinspark.operators.reports import avg_los_by_diagnosis
        plan = avg_los_by_diagnosis(adm, dx)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    before_join = plan.split("SortMergeJoin")[1] if "SortMergeJoin" in plan else plan
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(hadm_id" not in before_join


def test_bucketed_copies_keep_layout_on_rerun(spark, sf0001):
    db = fresh_database(spark)
    warehouse.write_bucketed_copies(spark, sf0001, db)
    warehouse.write_bucketed_copies(spark, sf0001, db)
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {db}.patients_bucketed").collect()}
    assert desc["Num Buckets"] == "10" and "subject_id" in desc["Bucket Columns"]
    assert spark.table(f"{db}.patients_bucketed").count() == \
        spark.read.parquet(os.path.join(sf0001, "patients.parquet")).count()


def test_typed_table_keeps_every_row(spark, odd):
    typed = warehouse.admissions_typed_table(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "admissions.parquet"))
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["admittime"] == "timestamp"


def test_infer_dataframe_types_sample_and_whole_table(spark):
    rows = [("1", "x", "2101-01-05"), ("2", "10", "7"), ("3", "", "")] + [(str(i), "y", "z") for i in range(4, 30)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    first = {r[0]: r[1] for r in ingest.infer_dataframe_types(df, 2, order_by=[F.col("a").cast("int")]).collect()}
    assert first == {"a": "BOOLEAN", "b": "INTEGER", "c": "DATE"}
    every = {r[0]: r[1] for r in ingest.infer_dataframe_types(df, None, rule="all").collect()}
    assert every == {"a": "INTEGER", "b": "TEXT", "c": "TEXT"}


def _python_type(values):
    """Guessed type by the stated rules, in plain Python (first type any value fits)."""
    import datetime as _dt

    def is_date(v):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y"):
            try:
                _dt.datetime.strptime(v, fmt)
                if fmt == "%Y-%m-%d" and not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
                    continue
                if fmt != "%Y-%m-%d" and not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
                    continue
                return True
            except ValueError:
                continue
        return False

    def is_int(v):
        return re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) is not None

    def is_real(v):
        return re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v) is not None

    if any(is_date(v) for v in values):
        return "DATE"
    if any(v.lower() in {"true", "false", "1", "0", "yes", "no"} for v in values):
        return "BOOLEAN"
    if any(is_int(v) for v in values):
        return "INTEGER"
    if any(is_real(v) for v in values):
        return "REAL"
    return "TEXT"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_infer_column_types_equals_plain_python(spark, folder_name):
    import csv

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    lines = spark.read.parquet(os.path.join(folder, "extract_lines.parquet"))
    sample = (lines.filter(F.col("file_path").endswith(".csv") & (F.col("line_no") <= 11))
              .select("file_path", "line_no", "line").collect())
    files = {}
    for r in sample:
        files.setdefault(r["file_path"], {})[r["line_no"]] = r["line"]
    want = {}
    for path, by_no in files.items():
        if 1 not in by_no:
            continue
        header = by_no[1].split(",")
        rows = [next(csv.reader([by_no[n]])) if by_no[n] else [] for n in sorted(by_no) if n >= 2]
        for i, name in enumerate(header):
            values = [row[i] for row in rows if i < len(row) and row[i] != ""]
            want[(path, i + 1)] = (name, _python_type(values))
    got = {(r["file_path"], r["column_position"]): (r["column_name"], r["inferred_type"])
           for r in ingest.infer_column_types(lines).collect()}
    assert got == want


def _python_cast(value, kind):
    """A text cell converted by the stated rules, in plain Python (unreadable -> None)."""
    import datetime as _dt
    if value is None or value == "":
        return None
    if kind == "INTEGER":
        return int(value.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", value) else None
    if kind == "REAL":
        ok = re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", value)
        return float(value.strip()) if ok else None
    if kind == "BOOLEAN":
        low = value.strip().lower()
        return True if low in {"true", "1", "yes"} else False if low in {"false", "0", "no"} else None
    if kind == "DATE":
        forms = [(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
                 (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")]
        for pattern, fmt in forms:
            if re.fullmatch(pattern, value):
                try:
                    return _dt.datetime.strptime(value, fmt).date()
                except ValueError:
                    continue
        return None
    return value


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingested_rows_equal_plain_python_parsing(spark, folder_name):
    import csv

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    lines = spark.read.parquet(os.path.join(folder, "extract_lines.parquet"))
    db = fresh_database(spark)
    ingest.ingest_lines(spark, lines, db)
    types = {}
    for r in ingest.infer_column_types(lines).collect():
        types.setdefault(r["file_path"], {})[r["column_name"].lower()] = r["inferred_type"]
    rows = lines.filter(F.col("file_path").endswith(".csv")).select("file_path", "line_no", "line").collect()
    files = {}
    for r in rows:
        files.setdefault(r["file_path"], {})[r["line_no"]] = r["line"]
    tables = {}
    for path in sorted(files):
        name = path.rsplit("/", 1)[-1][:-4]
        tables.setdefault(name, []).append(path)
    for name, paths in tables.items():
        table = spark.table(f"{db}.{name}")
        columns = table.columns
        added_by = {}
        for path in paths:
            for c in files[path][1].split(","):
                added_by.setdefault(c.lower(), path)
        want = []
        for path in paths:
            header = [c.lower() for c in files[path][1].split(",")]
            for n in sorted(k for k in files[path] if k > 1):
                text = files[path][n]
                fields = next(csv.reader([text])) if text else []
                row = []
                for c in columns:
                    key = c.lower()
                    kind = types[added_by[key]][key]
                    pos = header.index(key) if key in header else None
                    cell = fields[pos] if pos is not None and pos < len(fields) else None
                    row.append(_python_cast(cell, kind))
                want.append(tuple(row))
        got = [tuple(r) for r in table.collect()]
        assert sorted(got, key=str) == sorted(want, key=str), name


def test_described_schema_follows_first_file_then_new_columns(spark, sf001):
    from clinspark.plans import ingest as ingest_jobs
    spark_types = {"DATE": "date", "BOOLEAN": "boolean", "INTEGER": "bigint", "REAL": "double", "TEXT": "string"}
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    by_file = {}
    for r in ingest.infer_column_types(lines).collect():
        by_file.setdefault(r["file_path"], []).append((r["column_position"], r["column_name"], r["inferred_type"]))
    want = {}
    for path in sorted(by_file):
        name = path.rsplit("/", 1)[-1][:-4]
        cols = want.setdefault(name, [])
        seen = {c.lower() for c, _ in cols}
        for _, col, kind in sorted(by_file[path]):
            if col.lower() not in seen:
                cols.append((col, spark_types[kind]))
                seen.add(col.lower())
    got = {}
    for r in ingest_jobs.describe_ingested_schema(spark, sf001).orderBy("table_name", "position").collect():
        assert r["nullable"] is True
        got.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"]))
    assert got == want
