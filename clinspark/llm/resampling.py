"""Draw the documents that look most like a target text collection.

Every run of words falls into one of a fixed number of buckets. A bucket's gain is the
log of how much more common it is in the target than in the documents; a document weighs
the sum of its runs' gains. Random noise of the right shape on top of the weights makes
the highest scores a draw without replacement, in proportion to importance.

Within a batch each distinct run is interned once in an open-addressed table, where its
bucket and count are kept; every occurrence then only needs its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from clinspark.llm.common import by_size, materialise

#: Letters of A-Z in lower case, other ASCII characters but digits and a-z as blanks.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Texts longer than this are read in pieces.
PIECE = 1 << 22


def word_runs(text: str | None, longest: int) -> Iterator[list[bytes]]:
    """Lists of all runs of 1 to ``longest`` consecutive words, joined by one blank; repeats included."""
    data, at, before = (text or "").encode().translate(PLAIN), 0, []
    while at < len(data):
        cut = data.find(b" ", at + PIECE)
        cut = len(data) if cut < 0 else cut
        words, at = data[at:cut].split(), cut
        yield words
        joined = before + words
        for size in range(2, longest + 1):
            # Runs that end in this piece; the piece before gave the others.
            yield [b" ".join(joined[i:i + size]) for i in range(max(0, len(before) - size + 1), len(joined) - size + 1)]
        before = joined[max(0, len(joined) - longest + 1):]


class RunTable:
    """The distinct word runs of one batch, open-addressed by hash; equal hashes are told apart by their bytes."""

    def __init__(self, runs: list[bytes], buckets: int):
        keys = np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs)), dtype=">u8").astype(np.uint64)
        texts = np.fromiter(runs, dtype=object, count=len(runs))
        mask = np.uint64((1 << max(4, (2 * len(runs)).bit_length())) - 1)
        owner = np.full(int(mask) + 1, -1, dtype=np.int64)
        at = (keys & mask).astype(np.int64)
        left = np.arange(len(runs))
        while len(left):
            free = left[owner[at[left]] < 0]
            # Where several runs want one free slot, the last of them gets it.
            owner[at[free]] = free
            holder = owner[at[left]]
            other = keys[holder] != keys[left]
            other[~other] = texts[holder[~other]] != texts[left[~other]]
            left = left[other]
            at[left] = (at[left] + 1) & int(mask)
        used = np.flatnonzero(owner >= 0)
        slots = np.zeros(len(owner), dtype=np.int64)
        slots[used] = np.arange(len(used))
        #: The slot of each occurrence, and each slot's bucket and count.
        self.slots = slots[at]
        self.bucket = np.fromiter((zlib.crc32(run) % buckets for run in texts[owner[used]]), dtype=np.int64, count=len(used))
        self.count = np.bincount(self.slots, minlength=len(used))


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for rows in by_size(batch, "text"):
                table = RunTable([run for text in rows["text"] for runs in word_runs(text, longest) for run in runs], buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = (docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL").mapInPandas(count, "bucket bigint, n bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, dtype=np.int64)
    out[counted["bucket"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in the target, one imagined run in each."""
    in_docs, in_target = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_docs / ((s + 1.0) * in_target))) for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` (word runs) and ``weight``, the sum of their gains, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in by_size(batch, "text"):
                found, words, ends = [], [], []
                for text in rows["text"]:
                    parts = list(word_runs(text, longest))
                    words.append(sum(map(len, parts[::longest])))
                    found.extend(run for part in parts for run in part)
                    ends.append(len(found))
                table = RunTable(found, len(shared.value))
                sums = np.r_[0, np.cumsum(shared.value[table.bucket][table.slots])]
                ends = np.array(ends, dtype=np.int64)
                starts = np.r_[0, ends[:-1]]
                yield pd.DataFrame({"id": rows["id"], "n_words": words, "n_features": ends - starts, "weight": sums[ends] - sums[starts]})

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(compute, "id bigint, n_words bigint, n_features bigint, weight bigint"))


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in the given order over the whole table.

    Rows are dealt to ranges of the order, so that each task numbers its own range; only
    the number of rows per range is summed in one place.
    """
    placed = materialise(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = placed.groupBy("_range").count()
    before = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn("rank", within).join(before, "_range").withColumn("rank", F.col("rank") + F.col("_before")).drop("_range", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words or more are drawn: those with the highest
    scores, ties to the smaller id. Drawn ones are numbered by ``rank`` from 1; it is NULL
    for the others. The noise in a score depends on ``seed`` and the id, so reruns agree.

    A NULL or blank text has no features and weight 0. Repeated rows score alike and are drawn
    each on its own; rows with a NULL id all have the same noise and come last in ties.
    Without target texts the rarest buckets gain most. Other columns are not read. An empty
    table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, text_col))
    # Between 0 and 1, from the id alone.
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
              + 0.5) / 4294967296.0
    scored = materialise(weigh(docs, gains, longest, id_col, text_col)
                         .withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))))
    eligible = scored.where(F.col("n_words") >= least_words)
    draws = eligible.count() * percent // 100
    best = ranked(eligible, F.desc("score"), F.asc_nulls_last("id"))
    drawn = F.when(F.col("rank") <= draws, F.col("rank"))
    return best.withColumn("rank", drawn).unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))).drop("n_words")
