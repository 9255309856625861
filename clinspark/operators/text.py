"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.text import tokenize
from clinspark.operators.reports import top_by


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each word; case, punctuation and non-ASCII text kept.

    Words are exploded in the map tasks and counted with map-side combine,
    so a very frequent word is pre-counted per task before the shuffle.
    """
    return (df.select(F.explode(tokenize(col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ranked (ties by word in code-point order)."""
    order = [F.col("count").desc(), F.col("word").asc()]
    return top_by(counts, n, order).select("rank", "word", "count")
