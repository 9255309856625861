"""Streaming jobs: equal to the batch computation, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinspark.plans import streams
from clinspark.session import fresh_database
from clinspark.sources.changelog import merge_batch, read_current
from clinspark.streaming import jobs
from clinspark.streaming.messages import (decode_vitals, encode_messages, publish_messages,
                                          read_message_folder, read_message_stream)
from tests.oracle import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "vital_messages.parquet"))


def _write_parts(messages, folder, parts):
    bounds = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // 4 + 1
    for i in parts:
        (messages.filter((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step))
         .coalesce(1).write.mode("append").parquet(folder))


def _run_in_two_parts(spark, messages, start_job, read_result):
    """Run a job on half of the messages, stop, add the rest, restart, then rerun idle."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    _write_parts(messages, src, [0, 1])

    def run():
        stream = read_message_stream(spark, src, kind="parquet", max_files_per_trigger=1)
        q = start_job(stream, sink, ck)
        q.awaitTermination()
        assert q.exception() is None

    run()
    _write_parts(messages, src, [2, 3])
    run()
    first = _sorted(read_result(sink))
    run()
    assert _sorted(read_result(sink)) == first
    return first


def test_decode_edge_messages(spark):
    # Messages made up for the test: fractions, NaN, upper-case keys, a truncated object, a T separator.
    values = [
        '{"row_id": 1, "subject_id": 7, "icustay_id": 200000123.0, "itemid": 220045, "valuenum": NaN, '
        '"charttime": "2101-01-08 01:07:00", "valueuom": "bpm", "extra": 1}',
        '{"row_id": 2, "icustay_id": NaN, "itemid": 220045, "valuenum": null, "charttime": "2101-01-08T01:07:00"}',
        '{"ROW_ID": 3, "itemid": 220179, "valuenum": 98.6}',
        '{"row_id": 4, "itemid": 220045, "valuen',
        '[1, 2]',
        '{}',
        '{"row_id": 9, "itemid": 220045, "valuenum": 70.0} trailing',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    rows = {r["msg_offset"]: r for r in decode_vitals(df).collect()}
    assert rows[0]["row_id"] == 1 and rows[0]["icustay_id"] is None and rows[0]["valuenum"] is None
    assert rows[0]["charttime"] is not None and rows[0]["valueuom"] == "bpm"
    assert rows[1]["icustay_id"] is None and rows[1]["charttime"] is None and rows[1]["valuenum"] is None
    assert rows[2]["row_id"] is None and rows[2]["itemid"] == 220179 and rows[2]["valuenum"] == 98.6
    assert all(rows[3][f] is None for f in ("row_id", "itemid")) and rows[3]["readable"] is False
    assert rows[4]["readable"] is False and rows[5]["readable"] is True
    assert rows[6]["readable"] is False and rows[6]["row_id"] is None
    reasons = {r["msg_offset"]: r["reason"] for r in jobs.quarantine_reasons(decode_vitals(df)).collect()}
    assert reasons == {0: "no_item_or_value", 1: "no_item_or_value", 2: "bad_charttime", 3: "unreadable",
                       4: "unreadable",
                       5: "no_item_or_value", 6: "unreadable"}


def test_encode_then_decode_gives_back_the_rows(spark, sf0001):
    chart = spark.read.parquet(os.path.join(sf0001, "chartevents.parquet"))
    msgs = encode_messages(chart).withColumnRenamed("row_id", "msg_offset")
    decoded = decode_vitals(msgs).drop("readable", "msg_offset")
    expected = chart.select("row_id", "subject_id", "hadm_id", "icustay_id", "itemid",
                            F.date_trunc("second", "charttime").alias("charttime"),
                            F.when(~F.isnan("valuenum"), F.col("valuenum")).alias("valuenum"), "valueuom")
    assert _sorted(decoded) == _sorted(expected)


def test_publish_with_limit_sends_smallest_row_ids(spark, sf0001):
    chart = spark.read.parquet(os.path.join(sf0001, "chartevents.parquet"))
    target = tempfile.mkdtemp(prefix="publish-") + "/msgs"
    sent = publish_messages(chart, target, record_limit=50)
    got = read_message_folder(spark, target)
    assert sent == 50 == got.count()
    smallest = [r[0] for r in chart.orderBy("row_id").limit(50).select("row_id").collect()]
    assert sorted(r[0] for r in got.select("row_id").collect()) == sorted(smallest)


def test_alert_stream_equals_batch_across_restart(spark, messages):
    got = _run_in_two_parts(
        spark, messages,
        lambda s, sink, ck: jobs.vital_alert_stream(s, sink, ck, available_now=True),
        lambda sink: spark.read.parquet(sink))
    want = _sorted(jobs.alert_points_from_messages(decode_vitals(messages)))
    assert got == want


def test_dedup_stream_equals_batch_across_restart(spark, messages):
    got = _run_in_two_parts(
        spark, messages,
        lambda s, sink, ck: jobs.vital_message_dedup_stream(s, sink, ck, available_now=True),
        lambda sink: read_current(spark, sink, ["row_id"], jobs.DEDUP_SCHEMA))
    d = decode_vitals(messages).filter(F.col("row_id").isNotNull())
    want = _sorted(d.groupBy("row_id").agg(F.min("msg_offset").alias("msg_offset"),
                                           F.count(F.lit(1)).alias("copies")))
    assert got == want


def test_latest_vitals_equals_batch_across_restart(spark, messages):
    table = f"{fresh_database(spark)}.latest"
    got = _run_in_two_parts(
        spark, messages,
        lambda s, sink, ck: jobs.latest_vitals_per_stay(s, table, sink, ck, available_now=True),
        lambda sink: spark.table(table).select("icustay_id", "itemid", "charttime", "valuenum", "row_id"))
    # The table holds one row per key itself, also after all messages came a second time.
    again = read_message_stream(spark, os.path.dirname(messages.inputFiles()[0].replace("file://", "")), file_name="vital_messages.parquet")
    query = jobs.latest_vitals_per_stay(again, table, tempfile.mkdtemp(prefix="latest-"), tempfile.mkdtemp(prefix="latest-ck-"), available_now=True)
    query.awaitTermination()
    assert query.exception() is None
    assert spark.table(table).count() == spark.table(table).select("icustay_id", "itemid").distinct().count() == len(got)
    d = decode_vitals(messages).filter("icustay_id is not null and itemid is not null and charttime is not null "
                                       "and valuenum is not null")
    pdf = d.toPandas().sort_values(["charttime", "row_id", "msg_offset"], ascending=[False, False, True])
    best = pdf.drop_duplicates(["icustay_id", "itemid"], keep="first")
    want = sorted([(int(r.icustay_id), int(r.itemid), r.charttime.to_pydatetime().replace(tzinfo=None)
                    if r.charttime.tzinfo is None else r.charttime.tz_convert(None).to_pydatetime(),
                    float(r.valuenum), int(r.row_id)) for r in best.itertuples()],
                  key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got == want


def test_archive_keeps_each_message_once_and_reports_gaps(spark, tmp_path):
    # A made-up topic: equal offsets in two partitions, equal values, a value that isn't JSON, offsets 2, 5 and 6 missing.
    day = "2112-06-0{} 23:59:59"
    rows = [(o, p, f"{day.format(1 + o % 2)}", "vitals", "same" if o == 1 else f"{{{p}:{o}") for p in (0, 1) for o in (0, 1, 3, 4, 7) if (p, o) != (1, 3)]
    topic = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_ts string, topic string, value string").withColumn("msg_ts", F.to_timestamp("msg_ts"))
    for part in range(3):
        topic.where(F.col("msg_offset") % 3 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    stream = read_message_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
    archive = streams.archived_topic(stream, deliveries=2)
    assert _sorted(archive.select("msg_offset", "msg_partition", "msg_ts", F.lit("vitals"), "value")) == _sorted(topic)
    assert {str(r[0]) for r in archive.select("arrival_date").collect()} == {"2112-06-01", "2112-06-02"}
    assert _sorted(jobs.missing_offsets(archive)) == [(0, 2, 2), (0, 5, 6), (1, 2, 3), (1, 5, 6)]


def test_each_message_is_parsed_once(spark, messages):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    parses = plan(decode_vitals(messages)).count("from_json")
    assert parses and plan(jobs.quarantine_reasons(decode_vitals(messages)).select("msg_offset", "reason")).count("from_json") <= parses
    assert plan(jobs.alert_points_from_messages(decode_vitals(messages))).count("from_json") <= parses


def test_hourly_stream_equals_batch_across_restart(spark, messages):
    got = _run_in_two_parts(
        spark, messages,
        lambda s, sink, ck: jobs.vital_alerts_hourly_stream(s, sink, ck, available_now=True),
        lambda sink: read_current(spark, sink, ["icustay_id", "itemid", "window_start"], jobs.HOURLY_SCHEMA))
    d = decode_vitals(messages).filter(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    d = d.filter(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull()
                 & F.col("itemid").isin(220045, 220179))
    v = F.col("valuenum")
    alert = (((F.col("itemid") == 220045) & ((v < 40) | (v > 120)))
             | ((F.col("itemid") == 220179) & ((v < 90) | (v > 180))))
    want = _sorted(d.groupBy("icustay_id", "itemid", F.date_trunc("hour", "charttime").alias("window_start"))
                    .agg(F.count(v).alias("readings"), F.count_if(alert).alias("alerts"),
                         F.min(v).alias("min_value"), F.max(v).alias("max_value")))
    assert got == want


def test_hourly_stream_with_resend_horizon(spark, messages):
    base = tempfile.mkdtemp(prefix="stream-horizon-")
    stream = read_message_stream(spark, os.path.dirname(messages.inputFiles()[0].replace("file://", "")),
                                 kind="parquet", file_name="vital_messages.parquet")
    q = jobs.vital_alerts_hourly_stream(stream, f"{base}/sink", f"{base}/ck", available_now=True,
                                        resend_horizon="7 days")
    q.awaitTermination()
    assert q.exception() is None
    keys = ["icustay_id", "itemid", "window_start"]
    with_horizon = _sorted(read_current(spark, f"{base}/sink", keys, jobs.HOURLY_SCHEMA))
    base2 = tempfile.mkdtemp(prefix="stream-plain-")
    q = jobs.vital_alerts_hourly_stream(stream, f"{base2}/sink", f"{base2}/ck", available_now=True)
    q.awaitTermination()
    assert with_horizon == _sorted(read_current(spark, f"{base2}/sink", keys, jobs.HOURLY_SCHEMA))


def test_quarantine_stream_equals_batch(spark, messages):
    got = _run_in_two_parts(
        spark, messages,
        lambda s, sink, ck: jobs.vital_message_quarantine(s, sink, ck, available_now=True),
        lambda sink: spark.read.parquet(sink).select("msg_offset", "reason"))
    want = _sorted(jobs.quarantine_reasons(decode_vitals(messages)).select("msg_offset", "reason"))
    assert got == want


def test_replayed_batches_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="changelog-") + "/t"
    schema = "k long, v string"
    assert read_current(spark, path, ["k"], schema).count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    merge_batch(rows, path, 0)
    merge_batch(rows.limit(1), path, 1)             # a write that was cut short
    merge_batch(spark.createDataFrame([(1, "c")], schema), path, 2)
    merge_batch(rows, path, 1)                      # a batch written again
    assert sorted(spark_rows(read_current(spark, path, ["k"], schema))) == [(1, "c"), (2, "b")]


def test_published_folder_streams_back_to_the_same_points(spark, sf0001):
    chart = spark.read.parquet(os.path.join(sf0001, "chartevents.parquet"))
    base = tempfile.mkdtemp(prefix="publish-stream-")
    publish_messages(chart, f"{base}/msgs", chunk_size=500)
    stream = read_message_stream(spark, f"{base}/msgs", kind="text").withColumn(
        "msg_offset", F.get_json_object("value", "$.row_id").cast("bigint"))
    q = jobs.vital_alert_stream(stream, f"{base}/points", f"{base}/ck", available_now=True)
    q.awaitTermination()
    got = _sorted(spark.read.parquet(f"{base}/points").drop("msg_offset"))
    from clinspark.operators.vitals import alert_points, vital_alerts
    want = alert_points(vital_alerts(chart.withColumn("charttime", F.date_trunc("second", "charttime"))))
    assert got == _sorted(want.drop("row_id"))


def test_stream_jobs_on_an_empty_message_table(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="empty-msgs-")
    msgs = spark.read.parquet(os.path.join(sf0001, "vital_messages.parquet"))
    msgs.limit(0).write.parquet(os.path.join(folder, "vital_messages.parquet"))
    for job in (streams.vital_alert_stream, streams.vital_message_quarantine, streams.vital_message_dedup_stream,
                streams.vital_alerts_hourly_stream, streams.latest_vitals_per_stay):
        assert job(spark, folder).count() == 0


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="folder-msgs-")
    msgs = spark.read.parquet(os.path.join(sf0001, "vital_messages.parquet"))
    msgs.repartition(3).write.parquet(os.path.join(folder, "vital_messages.parquet"))
    got = streams.vital_alert_stream(spark, folder).count()
    assert got == streams.vital_alert_stream(spark, sf0001).count() > 0


def _python_decode(value):
    """One message decoded by the stated rules in plain Python (json accepts NaN)."""
    import datetime as dt
    import json
    import math
    import re

    empty = dict.fromkeys(["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime",
                           "valuenum", "valueuom"])
    try:
        obj = json.loads(value)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    for k in ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid"]:
        v = obj.get(k)
        out[k] = v if isinstance(v, int) and not isinstance(v, bool) else None
    v = obj.get("valuenum")
    out["valuenum"] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v) else None
    t = obj.get("charttime")
    if isinstance(t, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        try:
            out["charttime"] = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            out["charttime"] = None
    u = obj.get("valueuom")
    out["valueuom"] = u if isinstance(u, str) else None
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_decode_equals_plain_python_on_the_message_table(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    msgs = spark.read.parquet(os.path.join(folder, "vital_messages.parquet"))
    got = {r["msg_offset"]: r.asDict() for r in decode_vitals(msgs).drop("readable").collect()}
    for r in msgs.select("msg_offset", "value").collect():
        want = _python_decode(r["value"])
        have = {k: v for k, v in got[r["msg_offset"]].items() if k != "msg_offset"}
        assert have == want, (r["value"], have)


def test_alert_changes_survive_a_restart(spark, messages):
    found = _run_in_two_parts(
        spark, messages, lambda stream, sink, ck: jobs.vital_alert_changes_stream(stream, sink, ck, available_now=True),
        lambda sink: spark.read.schema(jobs.ALERT_CHANGE_SCHEMA).parquet(sink))
    limits = {220045: (40, 120, "Heart Rate Alert"), 220179: (90, 180, "Systolic BP Alert")}
    latest, alerts, changed, expected = {}, {}, {}, []
    for r in decode_vitals(messages).orderBy("msg_offset").collect():
        series = (r.icustay_id, r.itemid)
        if r.itemid not in limits or None in (r.icustay_id, r.charttime, r.valuenum) or series in latest and r.charttime <= latest[series]:
            continue
        low, high, name = limits[r.itemid]
        alert = "OK" if low <= r.valuenum <= high else name
        if alert != alerts.get(series, "OK"):
            expected.append((r.msg_offset, *series, r.charttime, r.valuenum, alert, changed.get(series)))
            changed[series] = r.charttime
        latest[series], alerts[series] = r.charttime, alert
    plain = _sorted(spark.createDataFrame(expected, jobs.ALERT_CHANGE_SCHEMA))
    assert found == plain and len(found) > 100
    assert _sorted(streams.vital_alert_changes_stream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))) == plain


def test_alert_changes_keep_one_state_for_many_stays(spark, messages):
    started = []

    def start(stream, sink, ck):
        started.append(jobs.vital_alert_changes_stream(stream, sink, ck, available_now=True, buckets=7))
        return started[-1]

    found = _run_in_two_parts(spark, messages, start, lambda sink: spark.read.schema(jobs.ALERT_CHANGE_SCHEMA).parquet(sink))
    assert started[1].lastProgress["stateOperators"][0]["numRowsTotal"] == 7
    assert found == _sorted(streams.vital_alert_changes_stream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
