"""Remove long passages that occur more than once, word for word.

A window of consecutive words is an edge of a De Bruijn graph: it leads from its first
words to its last ones. Edges met at several places are the repeated passages. To find
them without moving every edge through a shuffle,

* each edge has an anchor, the smallest hash among the short word runs inside it. Equal
  edges have equal anchors, so an edge whose anchor occurs once is not repeated;
* the edges of a document that follow each other and share an anchor form a path. Equal
  paths are compacted to one, with the number of its places; a path met twice is repeated
  as a whole. Single edges are only compared for paths that branch off from others;
* what is found is joined back to where each path occurs, and spans are cut out there.

An edge is known by its anchor and its own hash, two independent numbers of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from clinspark.llm.common import by_size, materialise

#: Words in the short runs that anchors are taken from.
ANCHOR_WORDS = 8
#: Edges in a path at most, so that a path's repeated edges fit the bits of one number.
PATH_EDGES = 32
#: Edges worked on at once.
SLICE = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all of its bits."""
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _run_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """One hash for each run of ``size`` word hashes, by doubling the length that is covered."""
    covered, done, at, width, power = words, None, 0, 1, np.array([factor], dtype=np.uint64)
    while width <= size:
        if size & width:
            part = covered[at:]
            done = part if done is None else done[:len(part)] * power + part
            at += width
        if 2 * width <= size:
            covered = covered[:len(covered) - width] * power + covered[width:]
        width, power = 2 * width, power * power
    return _mixed(done[:len(words) - size + 1])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:len(values) - step], values[step:]), covered + step
    return values


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each blank-separated word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, (text or "").encode().split())), dtype=">u8").astype(np.uint64)


def _slices(texts: pa.ChunkedArray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of many texts in a row, with each word's text and place; slices overlap by ``window`` - 1 words."""
    held, size = [], 0
    for row, text in enumerate(texts):
        words = word_hashes(text.as_py())
        for start in range(0, max(0, len(words) - window + 1), SLICE):
            part = words[start:start + SLICE + window - 1]
            held.append((part, np.full(len(part), row), np.arange(start, start + len(part))))
            size += len(part)
            if size >= SLICE:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _anchored(words: np.ndarray, row: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the edges that lie in one text, their anchors, and the hashes of all short runs."""
    short = _run_hashes(words, ANCHOR_WORDS, 0x2545F4914F6CDD1D)
    anchors = _smallest(short, window - ANCHOR_WORDS + 1)
    whole = np.flatnonzero(row[:len(anchors)] == row[window - 1:])
    return whole, anchors[whole], short


class KeyFilter:
    """Tells which 64-bit keys are surely not in a set; of others, few are let through by mistake.

    Its size is fixed, so it may go to every task however many keys there are. The more keys,
    the more it lets through: it only saves work, and nothing may depend on it.
    """

    BITS = 1 << 27

    def __init__(self, keys: DataFrame):
        at = F.pmod(F.col(keys.columns[0]), F.lit(self.BITS)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toPandas()
        held = np.zeros(self.BITS // 8, dtype=np.uint8)
        for part, bits in zip(parts["part"], parts["bits"]):
            held[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(held)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        at = keys.astype(np.uint64) & np.uint64(self.BITS - 1)
        return (self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """The anchors that stand at more than one place in the texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, row, _ in _slices(batch.column(0), window):
                whole, anchors, short = _anchored(words, row, window)
                reach = window - ANCHOR_WORDS + 1
                # The places of anchors: short runs as small as the anchor of some edge around them.
                of_edge = np.zeros(len(short) + reach - 1, dtype=np.uint64)
                of_edge[whole + reach - 1] = anchors
                largest = ~_smallest(~of_edge, reach)
                found, n = np.unique(short[short == largest], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["anchor", "n"])

    return (docs.select("text").where("text IS NOT NULL").mapInArrow(count, "anchor bigint, n bigint")
            .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))


def paths(docs: DataFrame, window: int, anchors: KeyFilter, picks: KeyFilter | None = None) -> DataFrame:
    """Runs of edges with one anchor in the texts of ``docs`` (``row``, ``text``), where ``anchors`` may hold it.

    Returns ``anchor``, ``row``, the ``first`` edge's place, the ``size`` in edges, ``path``, which equal runs of one anchor share,
    and ``pick``, a number of each single run. With ``picks``, only runs whose number it may hold are given, with their ``edges``.
    """
    known = anchors

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for words, row, place in _slices(batch.column(1), window):
                at, anchors, _ = _anchored(words, row, window)
                kept = known.may_hold(anchors)
                at, anchors = at[kept], anchors[kept]
                if not len(at):
                    continue
                edges = _run_hashes(words, window, 0xD6E8FEB86659FD93)[at]
                starts = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])])
                sizes = np.diff(np.r_[starts, len(at)])
                if sizes.max() > PATH_EDGES:
                    starts = np.concatenate([np.arange(a, a + n, PATH_EDGES) for a, n in zip(starts, sizes)])
                    sizes = np.diff(np.r_[starts, len(at)])
                # The first and the last edge overlap, so together they hold all words of the path.
                path = _mixed(edges[starts] * _MIX + edges[starts + sizes - 1] + sizes.astype(np.uint64))
                of_row, first = rows[row[at[starts]]], place[at[starts]]
                pick = _mixed(of_row.view(np.uint64) * _MIX + first.astype(np.uint64))
                columns = [anchors[starts].view(np.int64), of_row, first.astype(np.int32), sizes.astype(np.int32), path.view(np.int64), pick.view(np.int64)]
                if picks is not None:
                    chosen = picks.may_hold(pick)
                    columns = [c[chosen] for c in columns]
                    edges, sizes = edges[np.repeat(chosen, sizes)], sizes[chosen]
                    columns.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), edges.view(np.int64)))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names[:len(columns)])

    names = ["anchor", "row", "first", "size", "path", "pick", "edges"]
    schema = "anchor bigint, row bigint, first int, size int, path bigint, pick bigint" + ", edges array<bigint>" * (picks is not None)
    return docs.select("row", "text").where("text IS NOT NULL").mapInArrow(cut, schema)


def repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """Where repeated edges start in the texts of ``docs`` (``row``, ``text``).

    ``places`` lists, for each ``row`` that has any, the first edge of each path and the bits
    of those edges from there on that stand at another place too.
    """
    anchors = KeyFilter(repeated_anchors(docs, window))
    placed = materialise(paths(docs, window, anchors))
    distinct = materialise(placed.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.min("pick").alias("pick")))
    # A path met twice is repeated as a whole. Edges are compared where an anchor has several paths, or one path that may repeat within itself.
    branches = materialise(distinct.groupBy("anchor").agg(F.count("*").alias("paths"), F.sum("n").alias("n")).where("paths > 1 OR n = 1").select("anchor"))
    picks = KeyFilter(distinct.join(branches, "anchor", "left_semi").select("pick"))
    edges = (materialise(paths(docs, window, anchors, picks).select("anchor", "path", "edges").distinct())
             .select("anchor", "path", F.posexplode("edges").alias("offset", "edge")))
    common = materialise(edges.groupBy("anchor", "edge").count().where("count > 1").select("anchor", "edge"))
    single = edges.join(common, ["anchor", "edge"]).select("anchor", "path", F.expr("shiftleft(1L, offset)").alias("bits"))
    whole = distinct.where("n > 1").select("anchor", "path", F.expr("shiftleft(1L, size) - 1").alias("bits"))
    # Stored first, so that the rows of a very common path can be split among tasks.
    marked = materialise(single.unionByName(whole).groupBy("anchor", "path").agg(F.bit_or("bits").alias("bits")))
    return (placed.select("anchor", "path", "row", "first").join(marked, ["anchor", "path"])
            .groupBy("row").agg(F.collect_list(F.struct("first", "bits")).alias("places")))


def _cut(text: str | None, places: list | None, window: int) -> tuple[int, int, str]:
    """The number of words of a text, how many of them lie in repeated edges, and the others."""
    words = (text or "").encode().split()
    if places is None or not len(places):
        return len(words), 0, b" ".join(words).decode()
    first, bits = (np.array([p[name] for p in places]) for name in ("first", "bits"))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for offset in range(PATH_EDGES):
        at = first[(bits >> offset) & 1 == 1] + offset
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_spans(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by one blank) of every row.

    A word goes if it lies in a run of ``window`` words that also starts at any other place, in the same
    text or another; all copies of a passage go. ``window`` must exceed ``ANCHOR_WORDS``.

    A NULL or blank text has no words and keeps an empty text. Rows stored twice are two places, so
    their long texts go. Other columns are not read. An empty table gives an empty result.
    """
    # Rows alike in id and text get the same result, so they may share a number.
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    places = materialise(repeated_places(texts, window))
    repeating = KeyFilter(places.select("row"))

    @F.pandas_udf("boolean")
    def may_repeat(rows: pd.Series) -> pd.Series:
        return pd.Series(repeating.may_hold(rows.to_numpy()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in by_size(batch, "text"):
                done = [_cut(text, places, window) for text, places in zip(rows["text"], rows["places"])]
                yield pd.DataFrame(done, columns=["n_words", "n_removed", "kept"], index=rows.index).assign(id=rows["id"])

    # Only texts that may have repeated edges go through the join.
    whole = texts.where(~may_repeat("row")).withColumn("places", F.lit(None).cast(places.schema["places"].dataType))
    joined = texts.where(may_repeat("row")).join(places, "row", "left")
    return (whole.select("id", "text", "places").unionByName(joined.select("id", "text", "places"))
            .mapInPandas(cut, "id bigint, n_words bigint, n_removed bigint, kept string"))
