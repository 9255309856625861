"""Diagnosis sequences and ward exposure against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from clinspark.operators import declared, exposure, pathways
from clinspark.plans import declared as jobs, diagnoses
from clinspark.sources.tables import read_table

START = dt.datetime(2105, 3, 1)
STAY = "row_id bigint, subject_id bigint, hadm_id bigint, curr_wardid int, intime timestamp, outtime timestamp"
LAB = "hadm_id bigint, charttime timestamp, value string"


def _sequences(history, prefix=()):
    """Every sequence of codes that a history (a list of sets) holds, each once."""
    found = set()
    for i, codes in enumerate(history):
        for code in codes:
            longer = prefix + (code,)
            found |= {longer} | _sequences(history[i + 1:], longer)
    return found


def _frequent(adm, dx, min_patients, min_share):
    codes = defaultdict(set)
    for r in dx:
        if r.hadm_id is not None and r.icd9_code and r.icd9_code.strip(" "):
            codes[r.hadm_id].add(r.icd9_code.strip(" "))
    histories = defaultdict(lambda: defaultdict(set))
    for r in adm:
        try:
            at = dt.datetime.strptime(r.admittime or "", "%m/%d/%Y %H:%M")
        except ValueError:
            continue
        if codes[r.hadm_id]:
            histories[r.subject_id][at] |= codes[r.hadm_id]
    histories = [[sets[at] for at in sorted(sets)] for sets in histories.values() if len(sets) > 1]
    return histories, max(min_patients, min_share * len(histories))


def test_sequences_equal_a_plain_enumeration(spark):
    draw = random.Random(5)
    adm, dx = [], []
    for hadm in range(240):
        adm += [(hadm % 60, hadm, f"{draw.randint(1, 6)}/1/2105 8:00")] * draw.choice([1, 2])
        dx += [(hadm, draw.choice(["A", " A", "B", "C ", "D", "", None])) for _ in range(draw.randint(0, 3))]
    adm += [(1, 900, "2/30/2105 8:00"), (2, None, "1/1/2105 8:00"), (3, 901, None)]
    adm = spark.createDataFrame(adm, "subject_id bigint, hadm_id bigint, admittime string")
    dx = spark.createDataFrame(dx + [(900, "A"), (None, "A")], "hadm_id bigint, icd9_code string")
    histories, least = _frequent(adm.collect(), dx.collect(), 3, 0.1)
    counts = Counter(s for h in histories for s in _sequences(h) if len(s) > 1)
    expected = {(">".join(s), len(s), n) for s, n in counts.items() if n >= least}
    got = [tuple(r) for r in pathways.diagnosis_sequences(adm, dx, 3, 0.1).collect()]
    assert sorted(got) == sorted(expected) and max(n for _, n, _ in got) > 2
    assert pathways.diagnosis_sequences(adm.where("false"), dx).isEmpty()


def test_pairs_of_the_table_equal_a_plain_count(spark, sf001):
    got = {r.sequence: r.patients for r in diagnoses.diagnosis_sequences(spark, sf001).where("codes = 2").collect()}
    histories, least = _frequent(read_table(spark, sf001, "admissions").collect(), read_table(spark, sf001, "diagnoses_icd").collect(), 10, 0.02)
    counts = Counter()
    for history in histories:
        counts.update({f"{a}>{b}" for i, first in enumerate(history) for later in history[i + 1:] for a in first for b in later})
    assert got == {pair: n for pair, n in counts.items() if n >= least} and got


def _exposures(transfers, labs):
    """Cut each stay at all entries and exits of other patients' sources and look at every part."""
    positive = {}
    for r in labs:
        if None not in (r.hadm_id, r.charttime, r.value) and r.value.startswith("POS"):
            positive[r.hadm_id] = min(r.charttime, positive.get(r.hadm_id, r.charttime))
    stays = {r.row_id: r for r in transfers if None not in (r.row_id, r.subject_id, r.hadm_id, r.curr_wardid, r.intime, r.outtime) and r.intime < r.outtime}
    sources = defaultdict(list)
    for r in stays.values():
        if r.hadm_id in positive and positive[r.hadm_id] < r.outtime:
            sources[r.curr_wardid].append((r.subject_id, max(r.intime, positive[r.hadm_id]), r.outtime))
    found = set()
    for r in stays.values():
        others = [(max(a, r.intime), min(b, r.outtime)) for s, a, b in sources[r.curr_wardid] if s != r.subject_id and a < r.outtime and b > r.intime]
        cuts = sorted({t for span in others for t in span})
        parts = [(a, b) for a, b in zip(cuts, cuts[1:]) if any(x <= a and b <= y for x, y in others)]
        if parts:
            hours = sum(((b - a) for a, b in parts), dt.timedelta()) / dt.timedelta(hours=1)
            found.add((r.row_id, r.subject_id, r.hadm_id, r.curr_wardid, parts[0][0], round(hours, 9)))
    return found


def _rounded(df):
    rows = df.collect()
    found = {(*r[:5], round(r.exposed_hours, 9)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_exposure_equals_a_plain_search(spark, sf001):
    files = read_table(spark, sf001, "extract_files")
    expected = _exposures(declared.typed_records(files, "transfers").collect(), declared.typed_records(files, "labevents").collect())
    assert _rounded(jobs.ward_infection_exposure(spark, sf001)) == expected and expected


def test_exposure_on_a_crowded_ward(spark):
    draw = random.Random(8)
    at = lambda hours: START + dt.timedelta(hours=hours)
    stays = []
    for row in range(300):
        begin = draw.randint(0, 200)
        stays.append((row, row % 40, row % 90, draw.choice([1, 1, 2]), at(begin), at(begin + draw.choice([-1, 0, 3, 10, 60]))))
    stays += stays[:20] + [(None, 1, 1, 1, at(0), at(9)), (400, 1, 1, None, at(0), at(9)), (401, 1, 1, 1, at(0), None)]
    labs = [(hadm, at(draw.randint(0, 200)), draw.choice(["POS", "POSITIVE", "pos", "NEG", None])) for hadm in range(0, 90, 3)] + [(None, at(0), "POS"), (1, None, "POS")]
    transfers, results = spark.createDataFrame(stays, STAY), spark.createDataFrame(labs, LAB)
    expected = _exposures(transfers.collect(), results.collect())
    assert _rounded(exposure.ward_infection_exposure(transfers, results)) == expected and len(expected) > 50
    assert exposure.ward_infection_exposure(transfers, results.where("false")).isEmpty()


def test_touching_stays_share_no_time_and_own_stays_do_not_count(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    stays = [(1, 1, 1, 5, at(0), at(10)), (2, 2, 2, 5, at(10), at(20)), (3, 1, 3, 5, at(5), at(8)), (4, 3, 4, 5, at(9), at(50))]
    found = exposure.ward_infection_exposure(spark.createDataFrame(stays, STAY), spark.createDataFrame([(1, at(-5), "POS")], LAB))
    assert [tuple(r) for r in found.collect()] == [(4, 3, 4, 5, at(9), 1.0)]
