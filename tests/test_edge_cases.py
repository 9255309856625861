"""Cases at the edges: wide and many extract files, odd numbers and times, changed tables, held-out patients."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinspark.functions.numeric import floor_div
from clinspark.operators import ingest, reports, vitals
from clinspark.plans import icu, ingest as ingest_jobs, readmission, warehouse
from clinspark.session import fresh_database, shared_dir
from clinspark.sources.tables import external_table, read_table
from clinspark.streaming.messages import decode_vitals

LINES = "file_path string, line_no bigint, line string"
# Made-up readings, stays and extract lines throughout.


def test_service_columns_are_found_in_wide_files(spark, tmp_path):
    names = [f"c{i}" for i in range(16)] + ["prev_service", "curr_service", "x", "y"]
    rows = [("d/SERVICES.csv", 1, ",".join(names)), ("d/SERVICES.csv", 2, "," * 16 + "MED,SURG,,"), ("d/SERVICES.csv", 3, "," * 17 + "MED,,")]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "extract_lines.parquet"))
    got = {tuple(r) for r in ingest_jobs.service_transfers(spark, str(tmp_path)).collect()}
    assert got == {("MED", "SURG", 1), (None, "MED", 1)}


def test_cells_that_do_not_fit_are_kept_aside(spark, sf001):
    database = fresh_database(spark)
    lines = read_table(spark, sf001, "extract_lines")
    ingest.ingest_lines(spark, lines, database)
    kept = spark.table(f"{database}.{ingest.REJECTED_CELLS}")
    for table in ("PATIENTS", "SERVICES"):
        stored = spark.table(f"{database}.{table}")
        column = stored.columns[0]
        given = ingest.csv_lines(lines).filter((F.col("table_name") == table) & (F.col("line_no") > 1)
                                               & (F.trim(F.split("line", ",")[0]) != "")).count()
        rejected = kept.filter((F.col("table_name") == table) & (F.lower("column_name") == column.lower()))
        assert stored.filter(F.col(column).isNotNull()).count() + rejected.count() == given


def test_many_small_files_make_one_table(spark):
    rows = [(f"in/{i:03}/T.csv", n, line) for i in range(500) for n, line in enumerate(["A,b", f"{i},x"] if i else ["a,B", "0,x"], 1)]
    rows += [("in/999/T.csv", 1, "a,b,C"), ("in/999/T.csv", 2, "7,y,z")]
    database = fresh_database(spark)
    report = ingest.ingest_lines(spark, spark.createDataFrame(rows, LINES), database).collect()
    assert [tuple(r) for r in report] == [("T", 501, 501, 3)]
    assert spark.table(f"{database}.T").columns == ["a", "B", "C"]


def test_bucketed_reports_follow_changed_tables(spark, sf0001, tmp_path):
    for name in ("admissions", "patients", "icustays", "diagnoses_icd"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    pairs = [(warehouse.los_by_diagnosis_bucketed, warehouse.los_by_diagnosis_report),
             (warehouse.icu_readmissions_bucketed, warehouse.icu_readmissions_report),
             (warehouse.mortality_by_cohort_bucketed, warehouse.mortality_by_cohort_report)]
    for changed in (False, True):
        if changed:
            more = read_table(spark, sf0001, "admissions").withColumn("row_id", F.col("row_id") + 10**9).withColumn("hospital_expire_flag", F.lit(1))
            more.write.mode("append").parquet(str(tmp_path / "admissions.parquet"))
        for bucketed, plain in pairs:
            assert sorted(map(str, bucketed(spark, str(tmp_path)).collect())) == sorted(map(str, plain(spark, str(tmp_path)).collect()))


@pytest.mark.parametrize("text,whole", [
    ('{"row_id": 1}', True), (' {"row_id": 1}\n', True), ('{"row_id": NaN}', True), ("{}", True), ('{"row_id": 1} {"row_id": 2}', False),
    ('{"row_id": 1} , {}', False), ("{'row_id': 3}", False), ('{"row_id": 1', False), ("[]", False), ("7", False), ("", False), (None, False)])
def test_only_whole_objects_are_decoded(spark, text, whole):
    row = decode_vitals(spark.createDataFrame([(1, text)], "msg_offset bigint, value string")).first()
    assert row["readable"] == whole and (whole or row["row_id"] is None)


def test_numbers_and_times_keep_their_precision(spark):
    big = 2**62 + 1
    assert spark.range(1).select(floor_div(F.lit(big), F.lit(3)), floor_div(F.lit(-big), F.lit(3))).first() == (big // 3, -big // 3)
    at = lambda second, micro=0: dt.datetime(2112, 6, 1, 0, 0, second, micro)
    rows = [(1, 1, 220045, at(0, 250000), 1e29), (2, 1, 220045, at(1, 750000), 1e29), (3, 2, 220045, at(5), 3e-12)]
    chart = spark.createDataFrame(rows, "row_id bigint, icustay_id bigint, itemid int, charttime timestamp, valuenum double")
    assert {r["icustay_id"]: r["mean_value"] for r in vitals.stay_vital_summary(chart).collect()} == {1: 1e29, 2: 3e-12}
    first = vitals.alert_episodes(chart).filter("icustay_id = 1").first()
    assert (first["episode_start"], first["episode_end"], first["readings"]) == (rows[0][3], rows[1][3], 2)


def test_declared_tables_read_quoted_line_breaks_and_times(spark, tmp_path):
    lab = 'ROW_ID,SUBJECT_ID,HADM_ID,ITEMID,CHARTTIME,VALUE,VALUENUM,VALUEUOM,FLAG\n1,2,3,4,2112-06-01 10:00:00,"a ""b""\nc, d",1.5,mg,\n2,2,,4,soon,x,N/A,,delta\n'
    (tmp_path / "lab").mkdir()
    (tmp_path / "lab" / "LABEVENTS.csv").write_text(lab)
    database = fresh_database(spark)
    rows = external_table(spark, "labevents", str(tmp_path / "lab"), f"{database}.labevents").orderBy("row_id").collect()
    assert [(r["charttime"], r["value"], r["valuenum"]) for r in rows] == [(dt.datetime(2112, 6, 1, 10), 'a "b"\nc, d', 1.5), (None, "x", None)]


def test_clusters_need_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_transfer_flow_counts_moves_per_day(spark):
    at = dt.datetime(2112, 6, 1, 23, 59)
    rows = [("MICU", "CCU", at), ("MICU", "CCU", at), ("MICU", "MICU", at), ("CCU", "MICU", None), (None, "CCU", at)]
    got = reports.careunit_transfer_flow(spark.createDataFrame(rows, "first_careunit string, last_careunit string, outtime timestamp"))
    assert {tuple(r) for r in got.collect()} == {(at.date(), "MICU", "CCU", 2), (None, "CCU", "MICU", 1)}


def test_next_admission_needs_no_join(spark, sf0001):
    plan = readmission.readmission_labels(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_held_out_patients_are_not_trained_on(spark, sf001):
    sides = readmission.readmission_split(spark, sf001)
    held = {r["subject_id"] for r in sides.filter("side = 'test'").select("subject_id").distinct().collect()}
    assert not held & {r["subject_id"] for r in sides.filter("side = 'train'").select("subject_id").distinct().collect()}
    scored = readmission.readmission_model_patient_split(spark, sf001).toPandas()
    assert set(scored["row_id"]) <= {r["row_id"] for r in sides.filter("side = 'test'").collect()}
    # The area is the share of (readmitted, other) pairs in which the first scores higher; ties count half.
    yes, no = (scored.loc[scored["readmission_label"] == label, "probability"].to_numpy() for label in (1, 0))
    area = ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)
    assert readmission.readmission_auc(spark, sf001).first()["auc"] == pytest.approx(area)
