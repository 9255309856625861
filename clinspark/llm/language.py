"""Language identification by known words, backing off to shorter and shorter character n-grams.

A word seen in training scores by its log frequency in each language. A word never
seen there is cut into character n-grams of the greatest length; where an n-gram is
unknown too, the next shorter length takes its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

from clinspark.llm.common import materialise

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
JAVA_LETTERS = r"\p{L}[\p{L}\p{M}]*+"
LONGEST_GRAM = 4
HELD_WORDS = 150_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order; known words and n-grams, each with its row of log frequencies per language."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray


def fit(labelled: DataFrame, docs_per_language: int = 2_500, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn word and n-gram frequencies from texts with a known language.

    About ``docs_per_language`` different texts of each language are read at most, chosen by a
    hash; copies count once. That bounds the model, which holds all their words and n-grams.
    Rows without text or language are left out, and so are languages whose texts have no letter. Without any
    labelled row the model knows no language.

    A unit never seen in a language has the same small frequency in all languages, or the
    language with the least text would be the likeliest for every text with unseen units.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    nothing = LanguageModel([], [], np.zeros((0, 0)), [], np.zeros((0, 0)))
    if not sizes:
        return nothing
    share = F.element_at(F.create_map(*[F.lit(x) for lang, texts in sizes.items() for x in (lang, min(1.0, docs_per_language / max(1, texts)))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    words = (chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(JAVA_LETTERS), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))

    # Size 0 stands for whole words; blanks mark where a word begins and ends.
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = lambda size: F.transform(F.sequence(F.lit(1), F.length(padded) - size + 1), lambda at: F.struct(
        F.lit(size).alias("size"), F.substring(padded, at, F.lit(size)).alias("unit")))
    # A padded word has three characters at least.
    longest = F.when(F.length(padded) >= LONGEST_GRAM, grams(LONGEST_GRAM)).otherwise(F.array().cast("array<struct<size:int,unit:string>>"))
    units = F.concat(F.array(F.struct(F.lit(0).alias("size"), F.col("word").alias("unit"))), *[grams(n) for n in range(1, LONGEST_GRAM)], longest)
    counts = materialise(words.select("lang", "n", F.explode(units).alias("u")).groupBy("u.size", "u.unit", "lang").agg(F.sum("n").alias("n")))

    totals = {(r["size"], r["lang"]): r["total"] for r in counts.groupBy("size", "lang").agg(F.sum("n").alias("total")).collect()}
    different = {r["size"]: r["units"] for r in counts.groupBy("size").agg(F.approx_count_distinct("unit").alias("units")).collect()}
    languages = sorted({lang for _, lang in totals})
    if not languages:
        return nothing
    kept = (counts.groupBy("size", "unit")
            .agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)])
            .orderBy("size", "unit").toArrow())
    size = kept["size"].to_numpy()
    seen = np.column_stack([kept[f"n{i}"].to_numpy() for i in range(len(languages))])
    total = np.array([[totals.get((n, lang), 0) + different.get(n, 0) + 1 for lang in languages] for n in range(LONGEST_GRAM + 1)], dtype=float)
    frequency = np.where(seen > 0, (seen + 1) / total[size], 1 / total.max(axis=1)[size, None])
    scores, names, first = np.log(frequency).astype(np.float32), kept["unit"].to_pylist(), int(np.searchsorted(size, 1))
    return LanguageModel(languages, names[:first], scores[:first], names[first:], scores[first:])


class Predictor:
    """Scores texts with a fitted model; keeps the scores of words it has met."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.words, self.word_scores = dict(zip(model.words, range(len(model.words)))), model.word_scores
        self.grams, self.gram_scores = dict(zip(model.grams, range(len(model.grams)))), model.gram_scores
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1 << 12, len(model.languages)), dtype=np.float32)

    def _backed_off(self, word: str) -> np.ndarray:
        """Mean score of the n-grams that cover an unseen word, each as long as is known."""
        padded, grams, found, at = f" {word} ", self.grams, [], 0
        while at < len(padded):
            for size in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                known = grams.get(padded[at:at + size])
                if known is not None:
                    found.append(known)
                    break
            # A longer n-gram has covered the characters up to its last one.
            at += max(1, size - 1)
        return self.gram_scores[found].mean(axis=0) if found else np.zeros(len(self.languages), dtype=np.float32)

    def _place(self, word: str) -> int:
        place = len(self.places)
        if place == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        known = self.words.get(word)
        self.scores[place] = self._backed_off(word) if known is None else self.word_scores[known]
        self.places[word] = place
        return place

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability against the others, per word."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.places) > HELD_WORDS:
            self.places.clear()
        get, place = self.places.get, self._place
        at = [p if (p := get(w)) is not None else place(w) for w in words]
        mean = self.scores[at].mean(axis=0, dtype=np.float64)
        odds = np.exp(mean - mean.max())
        return self.languages[int(mean.argmax())], float(odds.max() / odds.sum())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``lang_pred`` and ``score``.

    A text that is NULL or has no letter is ``und`` with score 0. Only the text is
    looked at. Ties go to the language that sorts first. Columns of ``docs`` that
    have the new names are replaced. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(shared.value)
        for texts in batches:
            yield pd.DataFrame([predictor.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    # Declared nondeterministic, or a later filter on the result would run the prediction twice.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), predicted.asNondeterministic()(F.col(text_col)).alias("found"))
    return found.select("doc.*", "found.lang_pred", "found.score")


def is_held_out(id_col: Column) -> Column:
    """A fixed quarter of ids that training leaves out, so accuracy can be measured on it."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(4)) == 2
