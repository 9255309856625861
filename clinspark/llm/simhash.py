"""Near-duplicate documents by SimHash, compared through distances to reference fingerprints.

A pair of fingerprints can only differ in ``max_bits`` bits if their distances to
every reference fingerprint differ by at most ``max_bits``, so a table of those
distances discards most pairs before any two fingerprints are compared bit by bit.
Pairs meet in groups that share some whole blocks of bits: with ``max_bits`` + 2
blocks, two fingerprints within the limit agree in two blocks at least, so no pair
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from clinspark.llm.common import materialise, with_row_key
from clinspark.llm.components import connected_components

SEED = 42
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), SLICE):
        pieces = [joined[a:b] for a, b in zip(starts[at:at + SLICE], last[at:at + SLICE])]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(SEED))), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a signed bigint holding the 64 bits) of every row of ``docs``."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(compute, "id bigint, fingerprint bigint"))


def _block_keys(bits: Column, max_bits: int, shared_blocks: int) -> Column:
    """One key for each choice of ``shared_blocks`` blocks: the choice's number and the blocks' bits."""
    blocks = max_bits + shared_blocks
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), shared_blocks)):
        parts = [F.shiftrightunsigned(bits, edges[b]).bitwiseAND((1 << (edges[b + 1] - edges[b])) - 1) for b in chosen]
        widths = [edges[b + 1] - edges[b] for b in chosen]
        value = reduce(lambda key, part: F.shiftleft(key, part[1]).bitwiseOR(part[0]), zip(parts, widths), F.lit(number).cast("bigint"))
        keys.append(value)
    return F.array(*keys)


def _near(bits: np.ndarray, distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the index pairs are within ``max_bits``: the distance table first, then the bits themselves."""
    close = np.flatnonzero(np.abs(distances[left] - distances[right]).max(axis=1) <= max_bits)
    left, right = (np.broadcast_to(x, max(len(left), len(right)))[close] for x in (left, right))
    return close[np.bitwise_count(bits[left] ^ bits[right]) <= max_bits]


def _links(group: np.ndarray, bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits`` inside each run of equal ``group``.

    Short runs are compared shift by shift, all at once. In a longer run a search
    starts at one member and removes what it reaches, so a run of n members gives
    n - 1 links at most, however many of its pairs are near.
    """
    distances = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    run = np.repeat(np.arange(len(starts)), sizes)
    short = np.repeat(sizes <= 8, sizes)
    for shift in range(1, min(8, len(group))):
        left = np.flatnonzero((run[shift:] == run[:-shift]) & short[shift:])
        if len(left):
            near = left[_near(bits, distances, left, left + shift, max_bits)]
            yield nodes[near], nodes[near + shift]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        rest = np.arange(start, start + size)
        while len(rest) > 1:
            root, rest = rest[0], rest[1:]
            reached = [root]
            while reached and len(rest):
                found = _near(bits, distances, rest, np.array([reached.pop()]), max_bits)
                if len(found):
                    yield np.repeat(nodes[root], len(found)), nodes[rest[found]]
                    reached.extend(rest[found])
                    rest = np.delete(rest, found)


def near_links(nodes: DataFrame, max_bits: int, shared_blocks: int = 2, group_rows: int = 4096) -> DataFrame:
    """Edges (``node``, ``other``) that connect all distinct fingerprints within ``max_bits``.

    ``nodes`` has one row per distinct ``fingerprint`` with its ``node`` id. The edges
    join the same fingerprints as the set of all near pairs would, without listing
    every pair. Groups of more than ``group_rows`` fingerprints are split into parts
    that meet two at a time, so no task holds a whole large group.
    """
    keyed = nodes.select("node", "fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_bits, shared_blocks)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > group_rows).select("key", F.ceil(F.col("count") / group_rows).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    spread = (keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
              .withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
              .select("node", "fingerprint", F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last run may go on in the next batch.
            whole = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1])) if len(batch) else 0
            held = batch.iloc[whole:]
            yield from found(batch.iloc[:whole])
        if held is not None:
            yield from found(held)

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            bits = rows["fingerprint"].to_numpy().view(np.uint64)
            for node, other in _links(rows["cell"].to_numpy(), bits, rows["node"].to_numpy(), max_bits):
                yield pd.DataFrame({"node": node, "other": other})

    return (spread.repartition("cell").sortWithinPartitions("cell", "node")
            .mapInPandas(search, "node bigint, other bigint"))


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component``, the smallest ``id`` of its group, of all fingerprints in ``prints``."""
    nodes = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    roots = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    return nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at most;
    ``component`` is the smallest id reachable over links. A NULL or blank text has
    fingerprint 0 and is linked like any other; a NULL id never names a component
    unless nothing else is in it. Other columns are not read. An empty table gives an
    empty result.
    """
    prints = materialise(fingerprints(docs, shingle_words, id_col, text_col))
    return prints.join(_grouped(prints, max_bits), "fingerprint").select("id", "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    Documents with a NULL or repeated ``doc_id`` are told apart by their texts; one with a NULL id stays only
    if its group has no other. Of rows alike in id and text, one stays.
    """
    keyed, key = with_row_key(docs)
    prints = materialise(fingerprints(keyed, shingle_words, key))
    ids = keyed.select(F.col(key).alias("id"), F.col("doc_id").cast("bigint").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    kept = (prints.join(_grouped(prints, max_bits), "fingerprint").select("id", "component").distinct().join(ids, "id")
            .groupBy("component").agg(first.alias("first"), F.count("*").alias("rows")))
    kept = materialise(kept.select(F.col("first.id").alias(key), "rows"))
    out = keyed.join(kept.select(key), key, "left_semi")
    # Only a group of several rows can have rows alike.
    alike = out.join(kept.where("rows > 1"), key).groupBy(key).count().where("count > 1")
    return (out if alike.isEmpty() else out.dropDuplicates([key])).drop(key)
