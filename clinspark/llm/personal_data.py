"""Find personal data with several weak labelers whose reliability is estimated, not assumed.

Patterns propose candidate spans. Three labelers vote on each: a strict shape, a
gazetteer of known values, and cue words before the span. Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is and how
likely each candidate is personal data. Those likelihoods train a naive Bayes
classifier on the span's own features, which takes the final decision. Spans of the
exactly defined kinds always stay.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from clinspark.llm.common import materialise, with_row_key

_LOCAL = "[A-Za-z0-9._%+-]"
#: What a secret value is assigned to, and the value: between quotes, or up to the next blank.
_SECRET_NAME = r"(?i:password|passwd|secret|api[_-]?key|token)"
_SECRET_VALUE = r"""(?:"[^"\r\n]{8,}+"|'[^'\r\n]{8,}+'|[^\s]{8,}+)"""


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: what proposes it, what every match must satisfy, and its labelers.

    ``needs`` is a cheap pattern without which a text holds no match. ``strict`` and
    ``known`` are matched against the span, ``cue`` against the text before it.
    """

    name: str
    pattern: str
    needs: str
    strict: str
    known: str
    cue: str
    valid: str = "true"
    base: bool = False


# Possessive repeats and the look-behinds only save time: without them a match would
# be the same, but a long run of letters or digits would be tried from each place.
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$", r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk)$", r"(?i)(mail|contact|write)", base=True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"^([1-9][0-9]*\.)([0-9]+\.){2}[0-9]+$", r"^(?!127\.|0\.|255\.)", r"(?i)(\bip\b|address|host|server)",
         "forall(split(span, '[.]'), part -> length(ltrim('0', part)) <= 3 AND coalesce(try_cast(part AS int), 256) <= 255)", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]",
         r"^([0-9]{4}[ -]?){3}[0-9]{1,7}$", r"^(4|5[1-5]|2[2-7]|3[47]|6)", r"(?i)(card|visa|pay)",
         "length(digits) BETWEEN 12 AND 19 AND luhn_check(digits)", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         r"^\+[0-9]{1,3}[ .(-]", r"^\+(1|7|2[0-9]|3[0-9]|4[0-9]|5[0-9]|6[0-6]|8[1246]|9[0-58])", r"(?i)(phone|tel|call|mobile|fax)",
         "length(digits) BETWEEN 9 AND 15", True),
    Kind("secret", r"(?<![A-Za-z0-9])(?:(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])|"
         rf"""{_SECRET_NAME}["']?[ \t]*+[:=]++>?[ \t]*+{_SECRET_VALUE})""", rf"AKIA|gh[pousr]_|{_SECRET_NAME}",
         r"[0-9]", r"""^(AKIA|gh[pousr]_|[A-Za-z_-]+["']?[ \t]*(=|:[ \t]*[^\s]*[0-9"']))""", r"(?i)(key|login|secret|password)"),
    Kind("local_phone", r"(?<![0-9+-] ?|[0-9] ?\()(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])", r"[0-9]{3}[.-][0-9]{4}",
         r"^\(", r"^\(?[2-9]", r"(?i)(phone|tel|call|mobile|fax)"),
)
ORDER = {kind.name: place for place, kind in enumerate(KINDS)}
LABELERS = ("strict", "known", "cue")
CUE_CHARS = 40


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` as ``row`` and ``id``, and their candidate spans.

    A span has ``row``, ``id``, ``kind``, ``start`` and ``end`` (code points, end exclusive), one vote
    per labeler and its features. Texts are read once; only what was found is kept.
    """
    def found(kind: Kind) -> Column:
        gaps = F.split("text", kind.pattern, -1)
        matches = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
        each = F.transform(matches, lambda span, i: F.struct(
            F.lit(kind.name).alias("kind"), i.alias("place"), span.alias("span"), F.length(F.get("gaps", i)).cast("bigint").alias("gap"),
            F.right(F.get("gaps", i), F.lit(CUE_CHARS)).alias("before")))
        return gaps, each

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    none = "array<struct<kind:string,place:int,span:string,gap:bigint,before:string>>"
    for kind in KINDS:
        gaps, each = found(kind)
        holds = F.col("text").contains(kind.needs) if kind.needs == "@" else F.col("text").rlike(kind.needs)
        rows = (rows.withColumn("gaps", F.when(holds, gaps))
                .withColumn(kind.name, F.when(F.size("gaps") > 1, each).otherwise(F.array().cast(none))).drop("gaps"))
    rows = materialise(rows.select("id", F.concat(*[k.name for k in KINDS]).alias("found")).withColumn("row", F.monotonically_increasing_id()))

    earlier = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.select("row", "id", F.explode("found").alias("x")).select("row", "id", "x.*")
             .withColumn("start", F.col("gap") + F.coalesce(F.sum(F.col("gap") + F.length("span")).over(earlier), F.lit(0)))
             .withColumn("end", F.col("start") + F.length("span"))
             .withColumn("digits", F.regexp_replace("span", "[^0-9]", "")))
    by_kind = lambda value: F.coalesce(*[F.when(F.col("kind") == k.name, value(k)) for k in KINDS])
    spans = spans.where(by_kind(lambda k: F.expr(k.valid)))
    votes = [by_kind(lambda k: F.col("span").rlike(k.strict)).cast("int").alias("strict"),
             by_kind(lambda k: F.col("span").rlike(k.known)).cast("int").alias("known"),
             by_kind(lambda k: F.col("before").rlike(k.cue)).cast("int").alias("cue")]
    features = [F.least(F.length("span") / 6, F.lit(6)).cast("int").alias("length_band"),
                F.least(4 * F.length("digits") / F.length("span"), F.lit(3)).cast("int").alias("digit_band"),
                F.col("before").rlike(r"(^|\s)$").alias("stands_alone")]
    return rows.select("row", "id"), spans.select("row", "id", "kind", "start", "end", *votes, *features)


def reliabilities(patterns: dict[tuple, int], steps: int = 30) -> tuple[dict[tuple, float], dict[tuple, tuple[float, float]]]:
    """Expectation-maximisation over counted vote patterns (kind, vote, vote, ...).

    Returns each pattern's probability of being personal data, and for each kind and
    labeler how often it votes yes on true and on false candidates. A labeler is first
    taken to vote yes on 8 of 10 true and 2 of 10 false candidates; those ten
    imagined votes stay in the counts, so few candidates never give certainty.
    """
    kinds = {p[0] for p in patterns}
    prior = dict.fromkeys(kinds, 0.5)
    says_yes = {(kind, i): (0.8, 0.2) for kind in kinds for i in range(len(LABELERS))}
    likely: dict[tuple, float] = {}
    for _ in range(steps):
        for pattern in patterns:
            kind, votes = pattern[0], pattern[1:]
            true, false = prior[kind], 1 - prior[kind]
            for i, vote in enumerate(votes):
                yes = says_yes[kind, i]
                true, false = true * (yes[0] if vote else 1 - yes[0]), false * (yes[1] if vote else 1 - yes[1])
            likely[pattern] = true / (true + false)
        for kind in kinds:
            own = [(p, n) for p, n in patterns.items() if p[0] == kind]
            trues, total = sum(n * likely[p] for p, n in own), sum(n for _, n in own)
            prior[kind] = (trues + 5) / (total + 10)
            for i in range(len(LABELERS)):
                yes = [(n * likely[p], n * (1 - likely[p])) for p, n in own if p[i + 1]]
                says_yes[kind, i] = ((sum(t for t, _ in yes) + 8) / (trues + 10), (sum(f for _, f in yes) + 2) / (total - trues + 10))
    return likely, says_yes


def classifier(spans: DataFrame) -> Column:
    """The log odds that a span is personal data, from its kind and features.

    Spans are counted by votes and features first; the number of combinations is fixed by
    the labelers and feature bands, so the driver holds a small table at any input size.
    """
    features = ("length_band", "digit_band", "stands_alone")
    counted = spans.groupBy("kind", *LABELERS, *features).count().collect()
    patterns: dict[tuple, int] = defaultdict(int)
    for r in counted:
        patterns[r["kind"], *(r[v] for v in LABELERS)] += r["count"]
    likely, _ = reliabilities(patterns)
    sums: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for r in counted:
        true = likely[r["kind"], *(r[v] for v in LABELERS)]
        for key in [(r["kind"],), *((r["kind"], f, r[f]) for f in features)]:
            sums[key][0] += r["count"] * true
            sums[key][1] += r["count"] * (1 - true)
    # A feature met in few spans changes little: two imagined spans are as likely personal as the kind is.
    share = {key[0]: (true + 1) / (true + false + 2) for key, (true, false) in sums.items() if len(key) == 1}
    odds = {key: math.log((true + 2 * share[key[0]]) / (false + 2 * (1 - share[key[0]]))) for key, (true, false) in sums.items()}
    value = F.lit(0.0)
    for key, of_kind in odds.items():
        if len(key) == 1:
            value = value + F.when(F.col("kind") == key[0], of_kind).otherwise(0.0)
        else:
            value = value + F.when((F.col("kind") == key[0]) & (F.col(key[1]) == F.lit(key[2])), of_kind - odds[key[0],]).otherwise(0.0)
    return value


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every row of ``docs``.

    A span has ``start``, ``place`` (that of its kind), ``end``, ``kind`` and ``covered``, where the spans before
    it end. Spans are sorted by start, then by the order of ``KINDS``. A NULL or empty text has none;
    repeated rows give repeated results; other columns are not read.
    """
    rows, proposed = candidates(docs, id_col, text_col)
    base = F.col("kind").isin([k.name for k in KINDS if k.base])
    place = F.coalesce(*[F.when(F.col("kind") == name, at) for name, at in ORDER.items()])
    earlier = Window.partitionBy("row").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    kept = (proposed.where(base | (classifier(proposed) > 0)).withColumn("place", place)
            .withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0).cast("bigint"))).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "place", "end", "kind", "covered"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,covered:bigint>>")
    return rows.join(kept, "row", "left").select("id", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; other texts stay as they are.

    Overlapping spans become one, named after the first. ``n_chars`` follows the text. Ids may be NULL or repeated.
    """
    keyed, key = with_row_key(docs)
    found = find_personal_data(keyed, key).where(F.size("spans") > 0).groupBy(F.col("id").alias(key)).agg(F.first("spans").alias("spans"))
    # All columns of the documents in one, so that none can clash with those used here.
    joined = keyed.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(found, key, "left")
    text, spans = F.col("doc.text"), F.col("spans")
    between = lambda s: F.substring(text, (s["covered"] + 1).cast("int"), (s["start"] - s["covered"]).cast("int"))
    pieces = F.transform(spans, lambda s: F.when(s["start"] < s["covered"], "").otherwise(
        F.concat(between(s), F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    rest = F.substring(text, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"), F.length(text))
    clean = joined.select("doc", F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest)).alias("clean"), spans.isNull().alias("same"))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("same"), F.col("doc.n_chars")).otherwise(F.length("clean"))}
    return clean.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
