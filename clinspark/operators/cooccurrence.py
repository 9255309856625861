"""Most frequent pairs of diagnosis codes within one admission.

Counting every pair of codes of every admission costs the sum of squared
code-set sizes and, for an admission with very many codes, a quadratic
blow-up in one row. The top pairs are found exactly with support pruning
instead: a pair occurs in at most as many admissions as each of its codes.

1. Count admissions per code (one aggregation).
2. Count pairs among the ``probe`` most frequent codes only; the
   ``n``-th best count found there, ``t``, is a lower bound of the true
   ``n``-th best count.
3. Every pair with count >= t has two codes of frequency >= t, so counting
   the pairs among those codes yields the exact top ``n`` (ties included).

Pairs are only formed among candidate codes; the candidate set is a
DataFrame joined to the codes (Spark broadcasts it when its measured size is
small). The two counting passes run on the same cached code sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.functions.text import trimmed_code


def admission_code_sets(dx: DataFrame) -> DataFrame:
    """Distinct (hadm_id, trimmed code) rows; NULL/empty codes and NULL hadm_id dropped."""
    return (dx.select("hadm_id", trimmed_code("icd9_code").alias("code"))
              .filter(F.col("hadm_id").isNotNull() & F.col("code").isNotNull())
              .distinct())


def _pair_counts(codes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Admissions per unordered pair of candidate codes (code_a < code_b)."""
    kept = codes.join(candidates.select("code"), "code", "inner")
    sets = kept.groupBy("hadm_id").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    # One code at a time meets the codes after it, so that no row holds all pairs of an admission.
    pairs = (sets.select("codes", F.posexplode("codes").alias("at", "code_a"))
             .select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b")))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("admissions"))


def diagnosis_pairs(dx: DataFrame, n: int = 100, probe: int = 200) -> DataFrame:
    """The ``n`` code pairs seen together in the most admissions, ranked 1..n.

    Order: admissions descending, then code_a, then code_b ascending.
    """
    codes = admission_code_sets(dx).persist()
    freq = codes.groupBy("code").agg(F.count(F.lit(1)).alias("freq")).persist()
    try:
        top = freq.orderBy(F.col("freq").desc(), F.col("code")).limit(probe)
        probe_counts = _pair_counts(codes, top)
        bound = (probe_counts.orderBy(F.col("admissions").desc()).limit(n)
                 .agg(F.count(F.lit(1)).alias("k"), F.min("admissions").alias("t")).first())
        threshold = int(bound["t"]) if bound["k"] >= n else 1
        candidates = freq.filter(F.col("freq") >= threshold)
        counts = _pair_counts(codes, candidates)
        order = [F.col("admissions").desc(), F.col("code_a"), F.col("code_b")]
        w = Window.orderBy(*order)
        result = (counts.orderBy(*order).limit(n)
                  .withColumn("rank", F.row_number().over(w))
                  .select("rank", "code_a", "code_b", "admissions"))
        # At most n rows: keep them so the cached inputs can be released.
        rows = result.collect()
        return dx.sparkSession.createDataFrame(rows, result.schema)
    finally:
        freq.unpersist()
        codes.unpersist()
