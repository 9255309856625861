"""Mix document sources to target weights, counted in words.

Every document gets a key from a hash of its id. Within a source, documents are
taken in key order until the source's budget is spent; whole passes over the source
come first where the budget exceeds its size. The place of a document in that order
comes from prefix sums in two levels: over ranges of keys, then inside each range,
so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clinspark.llm.common import materialise, split_words, with_row_key

ROWS_PER_RANGE = 2_000


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most_passes: int = 3) -> dict[str | None, float]:
    """Share the total size by weight; what exceeds ``most_passes`` times a source's size goes to the others."""
    left, open_sources, targets = float(sum(sizes.values())), {s for s, n in sizes.items() if n and weights.get(s)}, dict.fromkeys(sizes, 0.0)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= most_passes * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most_passes * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def cycling_weights(sources: list[str | None], cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code point order, a NULL source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, most_passes: int = 3, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``taken``: whole passes over the source, and the rest of the budget
    in hash order, so that only one document is cut. Sources without a weight, and
    documents without words, give nothing. A NULL source is a source of its own; a
    repeated row counts each time. Rows that tie in their key are ordered by id and
    size, so reruns agree. The number of sources must fit the driver; documents need
    not. An empty table gives an empty result.
    """
    sized = materialise(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    F.size(split_words(F.col(text_col))).cast("bigint").alias("size"))
                        .withColumn("key", F.xxhash64(F.col("id"), F.lit(seed))))
    totals = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    targets = source_targets(sizes, cycling_weights(list(sizes)) if weights is None else weights, most_passes)

    def of_source(values: dict[str | None, float], kind: str) -> Column:
        named = [F.lit(x) for s, v in values.items() if s is not None for x in (s, v)]
        known = F.element_at(F.create_map(*named), F.col("source")) if named else F.lit(None)
        return F.when(F.col("source").isNull(), F.lit(values.get(None))).otherwise(known).cast(kind)

    ranges = {s: -(-r["rows"] // ROWS_PER_RANGE) for s, r in totals.items()}
    # Keys are spread evenly over the 64-bit range; its upper 31 bits choose the range of keys.
    place = (F.shiftright("key", 33) + (1 << 30)) * of_source(ranges, "bigint")
    ranged = sized.withColumn("range", F.shiftright(place, 31))
    before = (ranged.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
              .withColumn("before_range", F.sum("in_range").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
              .select(F.col("source").alias("of_source"), F.col("range").alias("of_range"), F.coalesce("before_range", F.lit(0)).alias("before_range")))
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
              .withColumn("source_size", of_source(sizes, "bigint")).withColumn("target", of_source(targets, "double")))
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("before") - F.col("before_range")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def apply_mixture(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``docs`` as mixed: each document as often as it is taken, and the last copy cut where the budget ends.

    Texts taken whole stay as they are; ``n_chars`` of a cut text is its new length.
    Documents that the mixture leaves out go. Ids may be NULL or repeated.
    """
    keyed, key = with_row_key(docs)
    words = (mix(keyed, weights, id_col=key).groupBy("id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.count("*").alias("rows"))
             .where("taken > 0"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    copies = (words.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("taken") / F.col("size")))))
              .select(F.col("id").alias(key), F.when(left < F.col("size"), F.ceil(left / F.col("rows"))).cast("int").alias("cut_to")))
    # All columns of the documents in one, so that none can clash with those used here.
    joined = keyed.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(copies, key)
    cut = F.array_join(F.slice(split_words(F.col("doc.text")), F.lit(1), F.col("cut_to")), " ")
    mixed = joined.select("doc", "cut_to", F.when(F.col("cut_to").isNull(), F.col("doc.text")).otherwise(cut).alias("mixed"))
    changed = {"text": F.col("mixed"), "n_chars": F.when(F.col("cut_to").isNull(), F.col("doc.n_chars")).otherwise(F.length("mixed"))}
    return mixed.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
