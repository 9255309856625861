"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is cut in halves of equal size again and again, which gives
centroids of lists of similar length. Every vector is stored in its nearest list,
and near a border in the next ones too. A search walks a graph of centroids from
neighbour to neighbour and reads the lists whose distance is within a ratio of the
nearest one's. Lists meet their queries in groups of bounded size.

Nearness is the inner product. One more coordinate makes all vectors equally long,
so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from clinspark.llm.common import materialise

GROUP_ROWS = 10_000


@dataclass(frozen=True)
class Index:
    """Centroids, the neighbours of each in the graph, and the length all vectors are brought to."""

    centroids: np.ndarray
    neighbours: np.ndarray
    length: float

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the coordinate that makes them all equally long."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1, keepdims=True), 0))
        return np.hstack([vectors, rest])

    def nearest_lists(self, points: np.ndarray, ratio: float, most: int, least: int = 1, beam: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and list: ``least`` to ``most`` lists, those within ``ratio`` times the nearest list's distance.

        All points walk the graph together. In each step every point visits the
        neighbours of the nearest centroid that it has not left yet, until the nearest
        ``beam`` centroids it knows are all left behind.
        """
        count, lists = len(points), len(self.centroids)
        most, least = min(most, lists), min(least, lists)
        beam = min(max(beam, most), lists)
        distance = np.full((count, lists), np.inf, dtype=np.float32)
        left = np.zeros((count, lists), dtype=bool)
        norms, rows = (self.centroids**2).sum(axis=1), np.arange(count)
        distance[:, 0] = ((points - self.centroids[0])**2).sum(axis=1)
        own = (points**2).sum(axis=1)
        while len(rows):
            at = np.where(left[rows], np.inf, distance[rows]).argmin(axis=1)
            left[rows, at] = True
            near = self.neighbours[at]
            distance[rows[:, None], near] = own[rows, None] + norms[near] - 2 * np.einsum("ij,ikj->ik", points[rows], self.centroids[near])
            bound = np.partition(distance[rows], beam - 1, axis=1)[:, beam - 1]
            rows = rows[np.where(left[rows], np.inf, distance[rows]).min(axis=1) < np.where(np.isinf(bound), np.finfo(np.float32).max, bound)]
        distance = np.maximum(distance, 0)
        nearest = np.sort(distance, axis=1)
        bound = np.clip(ratio**2 * nearest[:, 0] + 1e-9, nearest[:, least - 1], nearest[:, most - 1])
        return np.nonzero(distance <= bound[:, None])


def fit_index(sample: np.ndarray, length: float, lists: int, graph_degree: int = 16) -> Index:
    """Halve the sample at the median of its widest direction until there are ``lists`` parts, a power of two."""
    index = Index(np.zeros((1, 1)), np.zeros((1, 1), dtype=int), length)
    # A vector that occurs again and again would fill many lists with the same centroid.
    points = index.lengthened(np.unique(sample, axis=0))
    parts = [np.arange(len(points))]
    while len(parts) < lists and len(parts) * 2 <= len(points):
        halves = []
        for part in parts:
            centred = points[part] - points[part].mean(axis=0)
            along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
            order = part[np.argsort(along, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        parts = halves
    centroids = np.array([points[part].mean(axis=0) for part in parts])
    apart = ((centroids[:, None] - centroids[None])**2).sum(axis=2)
    near = np.argsort(apart, axis=1, kind="stable")[:, 1:graph_degree // 2 + 1]
    # Links along the order of the lists keep the graph in one piece.
    along = (np.arange(len(parts))[:, None] + [0, 1, -1]) % len(parts)
    return Index(centroids, np.hstack([near, along]), length)


def _usable(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and ``wanted`` of the rows that can be compared: finite, not zero, of the commonest length."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("wanted")).where("id IS NOT NULL AND vector IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return rows.where(F.size("vector") == (usual or 0))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


def _best_pairs(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best stored rows of one group for each of its queries; ties go to smaller ids."""
    if not len(queries) or not len(stored):
        return
    vectors, ids = _matrix(stored["vector"]), stored["id"].to_numpy()
    slack = 1e-9 * float((vectors**2).sum(axis=1).max())
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        wanted, own = _matrix(part["vector"]), part["id"].to_numpy()
        rough = wanted @ vectors.T
        least = np.partition(rough, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(part), -np.inf)
        q, v = np.nonzero(rough >= least[:, None] - slack * np.maximum(1, np.abs(wanted).max(axis=1))[:, None])
        q, v = (x[own[q] != ids[v]] for x in (q, v))
        # Scored again pair by pair, so that equal vectors get equal scores.
        score = np.einsum("ij,ij->i", wanted[q], vectors[v])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, q)
        kept = np.arange(len(q)) - first < k
        yield pd.DataFrame({"query_id": own[q[kept]], "id": ids[v[kept]], "score": score[kept]})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, ratio: float = 1.12, copies: int = 4, border: float = 1.05, fewest: int = 16,
            sample_rows: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score`` in double precision. The row itself
    is no candidate. Vectors that are NULL, all zero, of unusual length, or hold a
    NULL or non-finite component take no part. A row is stored in up to ``copies`` lists
    within ``border`` times its nearest distance; queries read all lists within ``ratio``, and
    the ``fewest`` nearest ones in any case, as a dense group of vectors may be shared by several.
    About ``sample_rows`` rows shape the centroids; every row is indexed.
    An empty table gives an empty result.
    """
    rows = materialise(_usable(vectors, is_query, id_col, vector_col))
    count, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    share = min(1.0, sample_rows / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).orderBy("id").select("vector").toPandas()
    if not len(sample):
        sample = rows.limit(1).select("vector").toPandas()
    most = min(count**0.5 / 4, len(sample) / 32)
    index = fit_index(_matrix(sample["vector"]), longest**0.5, 2 ** max(0, round(np.log2(max(most, 1))))) if count else None
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def listed(of_queries: bool):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 2_000):
                    part = batch.iloc[at:at + 2_000]
                    points = _matrix(part["vector"])
                    if of_queries:
                        row, place = shared.value.nearest_lists(np.hstack([points, np.zeros((len(points), 1))]), ratio, len(shared.value.centroids), least=fewest)
                    else:
                        row, place = shared.value.nearest_lists(shared.value.lengthened(points), border, copies)
                    yield pd.DataFrame({"list": place, "id": part["id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})
        return assign

    kind = f"list int, id bigint, vector {dict(rows.dtypes)['vector']}"
    stored = rows.select("id", "vector").mapInPandas(listed(False), kind)
    asked = rows.where("wanted").select("id", "vector").mapInPandas(listed(True), kind)

    def parts(of: DataFrame) -> DataFrame:
        """How many groups of bounded size each list needs."""
        return of.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))

    stored, asked = materialise(stored), materialise(asked)
    grid = parts(stored).withColumnRenamed("parts", "stored_parts").join(parts(asked).withColumnRenamed("parts", "asked_parts"), "list")

    def dealt(of: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (of.join(grid, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .select("list", "asked", "stored", "id", "vector"))

    def best(queries: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = list(_best_pairs(queries, group, k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})

    cell = ("list", "asked", "stored")
    pairs = (dealt(asked, "asked", "stored").groupBy(*cell).cogroup(dealt(stored, "stored", "asked").groupBy(*cell))
             .applyInPandas(best, "query_id bigint, id bigint, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
