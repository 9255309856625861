"""Score documents by how well each word fits the words on both sides of it.

A small network sees two words to the left and two to the right of a hidden word and
predicts that word. The sum of the log-probabilities of all words of a document is its
pseudo-log-likelihood.

The network tells frequent words apart, and groups of rarer words. A rarer word has its
group's probability times its own share of the group, from a table of all words' counts.

Training uses every word of every document once. Each task starts from the shared
weights, trains on its own texts, and returns its weights, which Spark averages by
number of words. A first round over a tenth of the documents gives all tasks a
common start; the second round takes the others.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import prod

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from clinspark.llm.common import by_size, materialise, split_words

FREQUENT = 1024
ENDINGS = 1024
CLASSES = 64
WIDTH = 8
AROUND = (-2, -1, 1, 2)
BATCH = 16_384
HELD_WORDS = 400_000
#: Rarer words at most whose counts go to every task.
COMMON = 100_000
#: One unit per frequent word, per group of rarer words with like endings, and for text borders.
UNITS = FREQUENT + ENDINGS
BORDER = UNITS
SHAPES = {"around": (len(AROUND), UNITS + 1, WIDTH), "hidden": (WIDTH,), "classes": (WIDTH, CLASSES), "class_bias": (CLASSES,),
          "words": (CLASSES, WIDTH, UNITS // CLASSES), "word_bias": (CLASSES, UNITS // CLASSES)}


class Words(dict):
    """The place of each word in ``units``, ``logs`` and ``keys``; words are entered when they are first met.

    ``units`` tells words apart for the network: rarer ones share a unit with others of like ending. ``logs`` holds
    the log count of common words, and ``keys``, for words whose count is not at hand, the number that Spark's ``xxhash64`` gives them.
    """

    def __init__(self, frequent: dict[str, int], common: dict[str, float] | None = None):
        self.frequent, self.common = frequent, common or {}
        self.empty()

    def empty(self) -> None:
        """Forget all words; place 0 is a text's border."""
        self.clear()
        self.units, self.logs, self.keys = array("i", [BORDER]), array("d", [0.0]), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        unit, log, key = self.frequent.get(text), 0.0, 0
        if unit is None:
            unit, log = FREQUENT + zlib.crc32(text[-3:].encode()) % ENDINGS, self.common.get(text)
            if log is None:
                log, key = 0.0, xxhash.xxh64_intdigest(word, 42)
                key -= (key >> 63) << 64
        self.units.append(unit)
        self.logs.append(log)
        self.keys.append(key)
        self[word] = len(self.units) - 1
        return len(self.units) - 1

    def flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts in one row of word places with borders between them; where words stand in it, and words per text."""
        if len(self) > HELD_WORDS:
            self.empty()
        rows = [list(map(self.__getitem__, text.lower().encode().split())) for text in texts]
        counts = np.array([len(row) for row in rows], dtype=np.int64)
        flat = np.zeros(counts.sum() + 2 * len(rows) + 2, dtype=np.int32)
        at = np.arange(counts.sum()) + np.repeat(2 * np.arange(1, len(rows) + 1), counts)
        flat[at] = np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=counts.sum())
        return flat, at, counts


@dataclass(frozen=True)
class MaskedModel:
    """The most frequent words with their units, the network's weights, and what rarer words' shares need.

    ``group_logs`` has the log of each unit's number of rarer words, plus one for words never
    seen. The log counts of the rarer words themselves are in ``common`` for about ``COMMON`` of them, so that most words
    need no join, and in the table ``rarer`` (``key`` and ``count_log``) for all others seen more than once.
    """

    frequent: dict[str, int]
    weights: dict[str, np.ndarray]
    group_logs: np.ndarray
    common: dict[str, float]
    rarer: DataFrame


def _untrained() -> dict[str, np.ndarray]:
    random = np.random.default_rng(7)
    return {name: (random.normal(0, 0.1, shape) if len(shape) > 1 else np.zeros(shape)).astype(np.float32) for name, shape in SHAPES.items()}


def _softmax(logits: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each row's target, and, to ``learn``, how far all probabilities are off. Works within ``logits``."""
    rows = np.arange(len(target))
    # One shift for all rows is enough, unless their logits lie so far apart that a row could vanish.
    top = logits.max(initial=0)
    logits -= top if top - logits.min(initial=0) < 60 else logits.max(axis=1, keepdims=True)
    picked = logits[rows, target]
    total = np.exp(logits, out=logits) @ np.ones(logits.shape[1], dtype=logits.dtype)
    if learn:
        logits /= total[:, None]
        logits[rows, target] -= 1
    return picked - np.log(total), logits


def _pass(weights: dict[str, np.ndarray], flat: np.ndarray, at: np.ndarray, learn: dict[str, np.ndarray] | None = None, rate: float = 0.1) -> np.ndarray:
    """Log-probability of the word at each place; with ``learn``, also a training step.

    A word is found in two steps: its class, then the word within it. ``learn`` holds the
    squared gradients so far, by which steps shrink.
    """
    # Words of a class stand together, so that each class is one product.
    target = flat[at]
    order = np.argsort((target % CLASSES).astype(np.uint8), kind="stable")
    at, target = at[order], target[order]
    of_class, within = target % CLASSES, target // CLASSES
    near = [flat[at + offset] for offset in AROUND]
    hidden = np.tanh(sum(weights["around"][i].take(unit, axis=0) for i, unit in enumerate(near)) + weights["hidden"])
    score, wrong = _softmax(hidden @ weights["classes"] + weights["class_bias"], of_class, learn is not None)
    ends = np.searchsorted(of_class, np.arange(CLASSES + 1))
    grads = {name: np.zeros_like(w) for name, w in weights.items()} if learn is not None else {}
    if learn is not None:
        grads["classes"], grads["class_bias"], back = hidden.T @ wrong, wrong.sum(axis=0), wrong @ weights["classes"].T
    for c, (start, end) in enumerate(zip(ends, ends[1:])):
        if start < end:
            part, word = hidden[start:end], within[start:end]
            by_word, wrong = _softmax(part @ weights["words"][c] + weights["word_bias"][c], word, learn is not None)
            score[start:end] += by_word
            if learn is not None:
                grads["words"][c], grads["word_bias"][c] = part.T @ wrong, wrong.sum(axis=0)
                back[start:end] += wrong @ weights["words"][c].T
    if learn is not None:
        back *= 1 - hidden**2
        grads["hidden"] = back.sum(axis=0)
        for i, unit in enumerate(near):
            for j in range(WIDTH):
                grads["around"][i, :, j] = np.bincount(unit, back[:, j], minlength=UNITS + 1)
        for name, grad in grads.items():
            grad /= len(at)
            learn[name] += grad**2
            weights[name] -= rate * grad / (np.sqrt(learn[name]) + 1e-6)
    scores = np.empty_like(score)
    scores[order] = score
    return scores


def count_words(docs: DataFrame, text_col: str = "text") -> tuple[dict[str, int], np.ndarray, dict[str, float], DataFrame]:
    """The most frequent words of all documents, numbered by falling frequency; ``group_logs``, ``common`` and ``rarer`` of the others."""
    counted = materialise(docs.select(F.explode(split_words(F.lower(F.col(text_col)))).alias("word")).groupBy("word").count())
    frequent = {r["word"]: i for i, r in enumerate(counted.orderBy(F.desc("count"), "word").limit(FREQUENT).collect())}
    others = counted.where(~F.col("word").isin(list(frequent)))
    group = F.crc32(F.right("word", F.lit(3)).cast("binary")) % ENDINGS
    sizes = np.zeros(UNITS)
    for r in others.groupBy(group.alias("group")).agg(F.sum("count").alias("n")).collect():
        sizes[FREQUENT + r["group"]] = r["n"]
    # Words fall into a few hundred bands by their count; whole bands are common as long as there is room.
    band = F.floor(8 * F.log2("count"))
    least, room = 8, COMMON
    for r in sorted(others.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= r["words"]
        if room < 0 or r["band"] < 8:
            least = max(least, r["band"] + (room < 0))
            break
    common = {r["word"]: r["log"] for r in others.where(band >= least).select("word", F.log("count").alias("log")).collect()}
    rarer = others.where((F.col("count") > 1) & (band < least)).select(F.xxhash64("word").alias("key"), F.log("count").alias("count_log"))
    return frequent, np.log(sizes + 1), common, rarer


def train(docs: DataFrame, rounds: tuple[float, ...] = (0.1, 0.9), text_col: str = "text") -> MaskedModel:
    """Train on all documents; ``rounds`` are the shares of them that each round takes, and add up to 1.

    A hash of the text decides on the round. NULL and blank texts teach nothing.
    """
    (frequent, group_logs, common, rarer), weights = count_words(docs, text_col), _untrained()
    slots = {name: prod(shape) for name, shape in SHAPES.items()}
    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    ends = [round(1e6 * sum(rounds[:i])) for i in range(len(rounds))] + [1_000_000]
    for start, end in zip(ends, ends[1:]):
        shared = docs.sparkSession.sparkContext.broadcast((frequent, weights))

        def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, own = Words(shared.value[0]), {name: w.copy() for name, w in shared.value[1].items()}
            learnt, words = {name: np.zeros_like(w) for name, w in own.items()}, 0
            for batch in batches:
                for rows in by_size(batch, "text"):
                    flat, places, _ = known.flat(list(rows["text"]))
                    flat = np.array(known.units)[flat]
                    places = np.random.default_rng(len(places)).permutation(places)
                    for at in range(0, len(places), BATCH):
                        _pass(own, flat, places[at:at + BATCH], learnt)
                    words += len(places)
            if words:
                values = np.concatenate([w.ravel() for w in own.values()]).astype(np.float64)
                yield pd.DataFrame({"slot": np.arange(len(values), dtype=np.int32), "total": values * words, "words": words})

        own_texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)).between(start, end - 1))
        averaged = (own_texts.mapInPandas(improve, "slot int, total double, words bigint")
                    .groupBy("slot").agg((F.sum("total") / F.sum("words")).alias("value")).toPandas().sort_values("slot"))
        if len(averaged):
            parts = np.split(averaged["value"].to_numpy(dtype=np.float32), np.cumsum(list(slots.values()))[:-1])
            weights = {name: part.reshape(SHAPES[name]) for name, part in zip(slots, parts)}
    return MaskedModel(frequent, weights, group_logs, common, rarer)


def score(docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``log_likelihood`` (summed over words) and ``per_word``, its mean, of every row.

    A NULL or blank text has no words, a sum of 0 and a NULL mean. Repeated rows give
    repeated results; other columns are not read; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.common, model.weights, model.group_logs))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, common, weights, group_logs = shared.value
        known = Words(frequent, common)
        for batch in batches:
            for rows in by_size(batch, "text"):
                words, places, counts = known.flat([t or "" for t in rows["text"]])
                flat, keys, words = np.array(known.units)[words], np.array(known.keys), words[places]
                scores = [_pass(weights, flat, places[at:at + BATCH]) for at in range(0, len(places), BATCH)]
                by_word = np.concatenate([*scores, np.zeros(0)]) - group_logs[flat[places]] + np.array(known.logs)[words]
                sums, ends = np.r_[0.0, np.cumsum(by_word, dtype=np.float64)], np.cumsum(counts)
                rarer = [(own := keys[words[end - n:end]])[own != 0] for end, n in zip(ends, counts)]
                yield pd.DataFrame({"id": rows["id"], "n_words": counts, "by_group": sums[ends] - sums[ends - counts], "rarer": rarer})

    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInPandas(compute, "id bigint, n_words bigint, by_group double, rarer array<bigint>").withColumn("row", F.monotonically_increasing_id()))
    # Texts without rarer words are spread by their row, or all of them would meet in one task.
    words = scored.select("row", "id", "n_words", "by_group", F.explode_outer("rarer").alias("word")).withColumn("key", F.coalesce("word", "row"))
    own = F.when(F.col("word").isNotNull(), F.col("count_log"))
    return (words.join(model.rarer, "key", "left").groupBy("row", "id", "n_words", "by_group").agg(F.coalesce(F.sum(own), F.lit(0.0)).alias("own"))
            .select("id", "n_words", (F.col("by_group") + F.col("own")).alias("log_likelihood"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
