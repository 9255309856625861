"""Sources and sinks: CSV extracts, declared tables, text lines, key/value output, folder ingest."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinspark.operators import ingest
from clinspark.plans import extracts
from clinspark.plans.ingest import ingest_folder
from clinspark.session import fresh_database
from clinspark.sources.schemas import schema_of
from clinspark.sources.tables import external_table, scan_csv, scan_lines
from clinspark.sources.warehouse import write_key_value
from tests.oracle import spark_rows


def _write_csv(df, path):
    (df.coalesce(1).write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_scan_csv_round_trip_with_line_breaks(spark, sf0001):
    adm = spark.read.parquet(os.path.join(sf0001, "admissions.parquet"))
    # Text with commas, quotes and a line break, made up for the test.
    odd = adm.limit(3).withColumn("diagnosis", F.lit('FEVER, "HIGH"\nSECOND LINE'))
    rows = adm.unionByName(odd)
    path = tempfile.mkdtemp(prefix="csv-") + "/admissions"
    _write_csv(rows, path)
    back = scan_csv(spark, path, schema=schema_of("admissions"))
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(rows), key=str)
    inferred = scan_csv(spark, path)
    assert inferred.count() == rows.count()


def test_external_table_binds_by_position_and_nulls_bad_cells(spark):
    path = tempfile.mkdtemp(prefix="ext-") + "/dx"
    # Diagnosis lines made up for the test, one with unparsable cells.
    lines = ["row_id,subject_id,hadm_id,seq_num,icd9_code", "1,10,100,1,4019", "2,x,101,abc,V3001"]
    spark.createDataFrame([(line,) for line in lines], "v string").coalesce(1).write.text(path)
    db = fresh_database(spark)
    df = external_table(spark, "diagnoses_icd", path, table=f"{db}.diagnoses_icd")
    rows = sorted(spark_rows(df))
    assert rows == [(1, 10, 100, 1, "4019"), (2, None, 101, None, "V3001")]
    again = external_table(spark, "diagnoses_icd", "/nonexistent", table=f"{db}.diagnoses_icd")
    assert again.count() == 2                          # declared only if absent


def test_word_count_from_files_and_key_value_output(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    notes = lines.filter(F.col("file_path").endswith(".txt")).select(F.col("line").alias("value"))
    src = tempfile.mkdtemp(prefix="notes-") + "/notes"
    notes.write.text(src)
    out = tempfile.mkdtemp(prefix="wc-") + "/out"
    got = extracts.word_count_from_files(spark, src, out)
    want = extracts.word_count_job(spark, sf001)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    # Earlier output is never removed: writing into the same folder again fails.
    with pytest.raises(Exception):
        extracts.word_count_from_files(spark, src, out)
    assert scan_lines(spark, out).count() == want.count()
    assert all("\t" in r[0] for r in scan_lines(spark, out).collect())


def test_average_age_from_files(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    src = tempfile.mkdtemp(prefix="pat-") + "/patients"
    lines.filter(F.col("file_path").endswith("/PATIENTS.csv")).select(F.col("line").alias("value")).write.text(src)
    out = tempfile.mkdtemp(prefix="age-") + "/out"
    got = extracts.average_age_at_death_from_files(spark, src, out).first()["average_age"]
    want = extracts.average_age_at_death_job(spark, sf001).first()["average_age"]
    assert abs(got - want) < 1e-9
    key, value = scan_lines(spark, out).first()[0].split("\t")
    assert key == "average_age" and abs(float(value) - want) < 1e-9


def test_write_key_value(spark):
    out = tempfile.mkdtemp(prefix="kv-") + "/kv"
    write_key_value(spark.createDataFrame([("a", 1), ("b c", 2)], "k string, v long"), "k", "v", out)
    assert sorted(r[0] for r in scan_lines(spark, out).collect()) == ["a\t1", "b c\t2"]


def test_ingest_folder_of_files_equals_line_ingest(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    first = sorted(r[0] for r in lines.filter(F.col("file_path").endswith(".csv"))
                   .select("file_path").distinct().collect())[0]
    src = tempfile.mkdtemp(prefix="ingest-")
    one = lines.filter(F.col("file_path") == first).orderBy("line_no").select("line").toPandas()
    with open(os.path.join(src, "PATIENTS.csv"), "w") as handle:
        handle.write("\n".join(one["line"]) + "\n")
    with open(os.path.join(src, "notes.txt"), "w") as handle:
        handle.write("not loaded\n")
    report = ingest_folder(spark, src).collect()
    assert [(r["table_name"], r["files"], r["row_count"]) for r in report] == [("PATIENTS", 1, len(one) - 1)]


def test_bulk_load_guesses_types_over_all_rows(spark):
    path = tempfile.mkdtemp(prefix="bulk-") + "/f.csv"
    with open(path, "w") as handle:
        # A small extract made up for the test.
        handle.write("ID,CODE,WHEN\n1,0101,2101-01-05\n2,V30,2101-02-05\n")
    db = fresh_database(spark)
    table = ingest.bulk_load_csv(spark, path, f"{db}.t")
    assert dict(table.dtypes) == {"ID": "bigint", "CODE": "string", "WHEN": "date"}
    ingest.bulk_load_csv(spark, path, f"{db}.t")
    assert table.count() == 4


def test_model_job_over_csv_extracts(spark, sf001):
    from clinspark.operators import model
    from clinspark.plans import readmission
    base = tempfile.mkdtemp(prefix="model-csv-")
    adm = spark.read.parquet(os.path.join(sf001, "admissions.parquet"))
    pat = spark.read.parquet(os.path.join(sf001, "patients.parquet"))
    _write_csv(adm, f"{base}/admissions")
    _write_csv(pat, f"{base}/patients")
    scored = readmission.readmission_model_from_extracts(spark, f"{base}/admissions", f"{base}/patients")
    assert scored.count() > 0
    assert scored.filter("probability < 0 or probability > 1").count() == 0
    from_csv = model.readmission_dataset(scan_csv(spark, f"{base}/admissions", schema_of("admissions")),
                                         scan_csv(spark, f"{base}/patients", schema_of("patients")))
    assert sorted(spark_rows(from_csv)) == sorted(spark_rows(model.readmission_dataset(adm, pat)))
