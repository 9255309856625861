"""Quality rules kept as a ledger of failure bits, so policies can change without reading texts again.

Every rule is evaluated once per document. The ledger holds the measurements and one
bit per failed rule; a policy is a set of rules, applied to the bits alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clinspark.llm.common import BLANKS, split_words

WINDOW = 3

#: Name and failing condition of each rule; the place in this list is the rule's bit.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "n_symbols > n_words"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("symbol_share", "10 * n_symbols > n_words"),
]

#: Rules of each policy version. Since v2, a text may have one symbol to ten words; v1 kept tables of words between bars.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length", "repeated_lines"),
    "v2": ("few_words", "repeated_words", "symbol_share", "word_length", "repeated_lines"),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {name: place for place, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in rules)


def _window_hashes(words: Column) -> Column:
    """A hash of every window of three words, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.lit(0), F.size(words) - WINDOW + 1))
    return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))


def _sorted_windows(hashes: Column) -> tuple[Column, Column]:
    """The windows as sorted numbers, and the mask of the bits that hold their places.

    A number holds the window's place in its lower bits, as many as the text's length needs, and
    its hash in the others. Sorted, equal windows stand side by side. In very long texts
    little is left of the hashes, so different windows can meet, too.
    """
    below = F.pow(F.lit(2.0), F.length(F.bin(F.size(hashes).cast("bigint")))).cast("bigint") - 1
    numbers = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(below)).bitwiseOR(i.cast("bigint"))))
    return numbers, below


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements that rules use, one row per row of ``docs``.

    Returns ``id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and ``n_dup_lines``
    (lines with a word; of those, the ones equal to an earlier line) and ``n_repeat_words``.
    A NULL or blank text measures 0 throughout. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("words", split_words(F.col("text")))
    numbers, below = _sorted_windows(F.col("hashes"))
    sized = split.withColumn("hashes", _window_hashes(F.col("words"))).select(
        "id", F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"), "hashes", numbers.alias("numbers"), below.alias("below"))
    # Numbers that differ in the bits of their places only may be equal windows; whole hashes then tell.
    close = lambda a, i: a.bitwiseXOR(F.get("numbers", i)).between(F.lit(0), F.col("below"))
    likely = F.transform(F.filter("numbers", lambda a, i: close(a, i + 1) | close(a, i - 1)), lambda a: a.bitwiseAND(F.col("below")))
    checked = sized.withColumn("likely", F.sort_array(F.transform(likely, lambda at: F.struct(F.get("hashes", at.cast("int")).alias("hash"), at.alias("at")))))
    same = lambda x, i: F.coalesce(x["hash"] == F.get("likely", i)["hash"], F.lit(False))
    placed = checked.withColumn("places", F.sort_array(F.transform(F.filter("likely", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(WINDOW).cast("bigint"), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW).cast("bigint"))))
    return placed.select(
        "id", "n_words", "word_chars", "n_symbols", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_repeat_words"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules it fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << place)).otherwise(0) for place, (_, fails) in enumerate(RULES)]
    return measure(docs, id_col, text_col).withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy_mask(POLICIES[policy])) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many fail nothing else.

    Works on the ledger's bits, first counted per combination. Returns ``rule``,
    ``failing`` and ``only_failing``, the documents that dropping the rule would bring back.
    """
    mask = policy_mask(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << place).cast("bigint").alias("bit"))
                      for place, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    counts = entries.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).count()
    return (counts.select("failed", "count", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_failing")))
