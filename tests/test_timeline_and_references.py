"""Patient timelines and missing references against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from clinspark.operators import declared, references, timeline
from clinspark.operators.reports import icu_los_by_careunit
from clinspark.plans import declared as jobs
from clinspark.sources.tables import read_table


def test_timeline_equals_a_plain_sort(spark, sf001):
    rows = jobs.patient_timeline(spark, sf001).collect()
    pat, adm, icu, chart, files = [read_table(spark, sf001, n) for n in ("patients", "admissions", "icustays", "chartevents", "extract_files")]
    def read(text):
        try:
            return dt.datetime.strptime(text or "", "%m/%d/%Y %H:%M")
        except ValueError:
            return None
    events = set()
    for r in adm.collect():
        events |= {(r.subject_id, read(r.admittime), "admission", r.row_id, r.hadm_id), (r.subject_id, read(r.dischtime), "discharge", r.row_id, r.hadm_id)}
    events |= {(r.subject_id, read(r.dod), "death", r.row_id, None) for r in pat.collect()}
    for r in icu.collect():
        events |= {(r.subject_id, r.intime, "icu_in", r.row_id, r.hadm_id), (r.subject_id, r.outtime, "icu_out", r.row_id, r.hadm_id)}
    events |= {(r.subject_id, r.intime, "ward_move", r.row_id, r.hadm_id) for r in declared.typed_records(files, "transfers").collect() if r.eventtype == "transfer"}
    events |= {(r.subject_id, r.charttime, "abnormal_lab", r.row_id, r.hadm_id) for r in declared.typed_records(files, "labevents").collect() if r.flag == "abnormal"}
    limits = {220045: (40, 120), 220179: (90, 180)}
    events |= {(r.subject_id, r.charttime, "vital_alert", r.row_id, r.hadm_id) for r in chart.where("valuenum IS NOT NULL AND NOT isnan(valuenum)").collect()
               if r.itemid in limits and not limits[r.itemid][0] <= r.valuenum <= limits[r.itemid][1]}
    histories = defaultdict(list)
    for event in sorted((e for e in events if None not in e[:4]), key=lambda e: e[:4]):
        histories[event[0]].append(event)
    expected = {(s, i, *e[1:3], e[4], e[3]) for s, history in histories.items() for i, e in enumerate(history, 1)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected and {r.event_type for r in rows} >= {"ward_move", "abnormal_lab", "vital_alert"}


def test_positions_run_on_over_weeks_and_ties(spark):
    at = lambda day: dt.datetime(1969, 12, 1) + dt.timedelta(days=day)
    events = [(1, at(day), kind, 7, row) for day in (0, 0.5, 40, 41, 400) for kind in ("b", "a") for row in (2, 10)] + [(2, at(3), "a", None, 1)]
    table = spark.createDataFrame(events, "subject_id bigint, event_time timestamp, event_type string, hadm_id bigint, source_row_id bigint")
    got = [(r.subject_id, r.event_time, r.event_type, r.source_row_id) for r in timeline.number_events(table).orderBy("subject_id", "position").collect()]
    assert got == sorted((s, t, kind, row) for s, t, kind, _, row in events)
    assert [r.position for r in timeline.number_events(table).where("subject_id = 1").orderBy("position").collect()] == list(range(1, 21))
    assert timeline.number_events(table.where("false")).isEmpty()


def test_missing_ids_count_records_once(spark):
    child = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (None, 5), (3, 6), (4, None), (None, 8)], "row_id bigint, itemid int")
    parent = spark.createDataFrame([(6,), (6,), (None,)], "itemid int")
    assert [tuple(r) for r in references.missing_ids(child, parent, "itemid").collect()] == [(5, 2)]


def test_reference_checks_equal_a_plain_search(spark, sf001):
    got = {tuple(r) for r in jobs.warehouse_reference_checks(spark, sf001).collect()}
    names = ("patients", "admissions", "diagnoses_icd", "icustays", "chartevents", "d_items")
    held = {n: read_table(spark, sf001, n).collect() for n in names}
    files = read_table(spark, sf001, "extract_files")
    held |= {n: declared.typed_records(files, n).collect() for n in ("transfers", "labevents")}
    whole = lambda text: int(text) if text.strip().isdigit() else None
    held["services"] = []
    for r in read_table(spark, sf001, "extract_lines").collect():
        if r.file_path.rsplit("/", 1)[-1] == "SERVICES.csv" and r.line_no != 1:
            fields = (r.line.split(",") + [""] * 3)[:3]
            held["services"].append({"row_id": whole(fields[0]), "hadm_id": whole(fields[2])})
    expected = set()
    for column, (parent, children) in references.REFERENCES.items():
        known = {r[column] for r in held[parent]}
        for child in children:
            carriers = defaultdict(set)
            for r in held[child]:
                if r["row_id"] is not None and r[column] is not None and r[column] not in known:
                    carriers[r[column]].add(r["row_id"])
            expected |= {(child, column, missing, len(rows)) for missing, rows in carriers.items()}
    assert got == expected and got


def test_stay_lengths_are_averaged_as_stored(spark):
    stays = spark.createDataFrame([("A", 0.00504), ("A", 0.00495), ("B", None), ("C", 2.344999)], "first_careunit string, los double")
    assert {r.first_careunit: r.avg_los_days for r in icu_los_by_careunit(stays).collect()} == {"A": 0.0, "B": None, "C": 2.34}
