"""Pair counting and gap episodes against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from clinspark.operators.cooccurrence import diagnosis_pairs
from clinspark.operators.sequences import gap_episodes


def _brute_pairs(rows, n):
    sets = {}
    for hadm, code in rows:
        if hadm is None or code is None or code.strip() == "":
            continue
        sets.setdefault(hadm, set()).add(code.strip())
    counts = Counter()
    for codes in sets.values():
        for a, b in itertools.combinations(sorted(codes), 2):
            counts[(a, b)] += 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:n]
    return [(i + 1, a, b, c) for i, ((a, b), c) in enumerate(ordered)]


def test_pairs_equal_brute_force(spark):
    rnd = random.Random(11)
    codes = [f"{i:04d}" for i in range(60)]
    weights = [1.0 / (i + 1) for i in range(60)]
    rows = []
    for hadm in range(400):
        for _ in range(rnd.randint(0, 8)):
            rows.append((hadm, rnd.choices(codes, weights)[0]))
    rows += [(999, c) for c in codes]                     # one admission with every code
    rows += [(5, " 0001"), (5, None), (None, "0002"), (6, ""), (6, "0001"), (6, "0001")]
    df = spark.createDataFrame([(i, h, c) for i, (h, c) in enumerate(rows)],
                               "row_id long, hadm_id long, icd9_code string")
    for probe in (3, 200):
        got = [tuple(r) for r in diagnosis_pairs(df, n=25, probe=probe).collect()]
        assert sorted(got) == _brute_pairs(rows, 25)


def _brute_episodes(rows, gap):
    out = []
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        cur = [items[0]]
        for t, v in items[1:]:
            if (t - cur[-1][0]).total_seconds() > gap:
                out.append((k, cur[0][0], cur[-1][0], len(cur), min(x[1] for x in cur), max(x[1] for x in cur)))
                cur = []
            cur.append((t, v))
        out.append((k, cur[0][0], cur[-1][0], len(cur), min(x[1] for x in cur), max(x[1] for x in cur)))
    return sorted(out)


def test_gap_episodes_equal_brute_force(spark):
    rnd = random.Random(5)
    start = dt.datetime(2101, 1, 1)
    rows = []
    for key in range(4):
        t = start
        for _ in range(300):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 30, 60, 61, 90, 600, 1440]))
            rows.append((key, t, float(rnd.randint(0, 200))))
    df = spark.createDataFrame(rows, "k long, t timestamp, v double")
    for bucket in (3600, 86400, 7 * 86400):
        got = sorted(tuple(r) for r in gap_episodes(df, ["k"], "t", "v", gap_seconds=3600,
                                                    bucket_seconds=bucket).collect())
        assert got == _brute_episodes(rows, 3600)


def test_next_in_sequence_equals_sorted_lead(spark):
    from clinspark.operators.sequences import next_in_sequence
    rnd = random.Random(9)
    start = dt.datetime(2101, 1, 1)
    rows = []
    for i in range(600):
        key = rnd.choice([1, 1, 1, 2, 3])
        t = None if rnd.random() < 0.05 else start + dt.timedelta(days=rnd.randint(0, 2000), minutes=rnd.choice([0, 1]))
        rows.append((i, key, t, rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "row_id long, k long, t timestamp, h long")
    for bucket in (86400, 30 * 86400, 10 ** 9):
        got = {r["row_id"]: r["nxt"] for r in
               next_in_sequence(df, ["k"], ["t", "h", "row_id"], "t", "t", "nxt", bucket).collect()}
        want = {}
        for k in {r[1] for r in rows}:
            seq = sorted([r for r in rows if r[1] == k],
                         key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[3], r[0]))
            for a, b in zip(seq, seq[1:] + [None]):
                want[a[0]] = b[2] if b else None
        assert got == want
