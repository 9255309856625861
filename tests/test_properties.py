"""Property tests: random small inputs against plain-Python versions, any partitioning."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from clinspark.functions.numeric import rounded_ratio
from clinspark.functions.text import tokenize
from clinspark.operators.reports import avg_los_by_diagnosis

SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)), min_size=1, max_size=30),
       st.sampled_from([1, 100]))
def test_rounded_ratio_matches_decimal_half_up(spark, pairs, factor):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", factor)).collect()]
    for (n, d), g in zip(pairs, got):
        exact = Decimal(factor * n) / Decimal(d)
        sign = -1 if exact < 0 else 1
        want = sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(want)


WORD_CHARS = st.sampled_from(list("aA,.é \t\n\r\f\u000b x"))


@SETTINGS
@given(st.lists(st.text(WORD_CHARS, max_size=20), min_size=1, max_size=20))
def test_tokenize_matches_python_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got == [[w for w in re.split("[ \t\n\r\f]+", s) if w] for s in lines]


TIMES = st.sampled_from(["1/1/2101 0:00", "1/1/2101 23:59", "1/2/2101 0:01", "3/5/2101 12:30",
                         "2/30/2101 1:00", "", None, "12/31/2100 23:59"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), TIMES, TIMES), min_size=1, max_size=15),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["A", "B", None, " A"])),
                max_size=25),
       st.integers(1, 5))
def test_stay_per_code_matches_pairs_and_ignores_partitioning(spark, adm_rows, dx_rows, parts):
    import datetime as dt

    def parse(s):
        try:
            return dt.datetime.strptime(s, "%m/%d/%Y %H:%M") if s else None
        except ValueError:
            return None

    adm = spark.createDataFrame([(i, h, a, d) for i, (h, a, d) in enumerate(adm_rows)],
                                "row_id long, hadm_id long, admittime string, dischtime string").repartition(parts)
    dx = spark.createDataFrame([(i, h, c) for i, (h, c) in enumerate(dx_rows)],
                               "row_id long, hadm_id long, icd9_code string").repartition(parts)
    got = {r[0]: r[1] for r in avg_los_by_diagnosis(adm, dx).collect()}
    sums: dict = {}
    for _, (h, a, d) in enumerate(adm_rows):
        for hh, code in dx_rows:
            if hh is None or hh != h:
                continue
            s = sums.setdefault(code, [0, 0])
            pa, pd = parse(a), parse(d)
            if pa and pd:
                s[0] += (pd.date() - pa.date()).days
                s[1] += 1
    want = {}
    for code, (total, n) in sums.items():
        if n == 0:
            want[code] = None
        else:
            exact = Decimal(total) / Decimal(n)
            sign = -1 if exact < 0 else 1
            want[code] = float(sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want
