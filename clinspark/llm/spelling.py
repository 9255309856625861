"""Group spelling variants: words that differ in one character, led by the commonest of them.

A word and one near it have the same characters before some place and after it. So every
word is written as pairs of trie nodes: the node of its first characters in a trie of
all words, and the node of its last characters in a trie of all reversed words. A pair that
leaves one character out meets

* the same pair of another word, where that character is replaced;
* the pair without a gap of the word that lacks the character.

A pair meets at most one word per letter of the alphabet, so these groups stay small.
Nodes are numbered in one pass over the sorted words, the depth-first order of their trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from clinspark.llm.common import materialise

#: Words that begin with the same characters, this many, are numbered by one task.
SHARED = 4


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, id_col: str = "doc_id", text_col: str = "text",
                drop_one_in: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    Words are runs of Latin letters; only A-Z are lower-cased. With ``drop_one_in``, about one in
    that many (document, word) pairs loses a character, chosen by a hash, which plants misspellings
    at a known rate.
    """
    letters = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(letters, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))
             .where(F.length("word") >= least_length))
    if drop_one_in:
        number = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        place = (F.col("number") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), place), F.substring(F.col("word"), place + 2, F.length("word")))
        words = (words.withColumn("number", number).select(F.when(F.col("number") % drop_one_in == 0, shorter).otherwise(F.col("word")).alias("word"))
                 .where(F.length("word") >= least_length))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def trie_nodes(words: DataFrame, text: Column, name: str) -> DataFrame:
    """``word`` and ``name``: the trie node of every beginning of ``text``, the empty one first.

    The nodes of the first ``SHARED`` - 1 characters are made of those characters; deeper ones are
    numbered within the task that has all words beginning alike.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, nodes, last = "", [0], 0
        for batch in batches:
            out = []
            for text, task in zip(batch["text"], batch["task"]):
                same = 0
                for x, y in zip(before, text):
                    if x != y:
                        break
                    same += 1
                nodes = nodes[:same + 1]
                for depth in range(same + 1, len(text) + 1):
                    if depth < SHARED:
                        # Negative, 21 bits a character.
                        nodes.append(-sum((ord(c) + 1) << 21 * i for i, c in enumerate(text[:depth])))
                    else:
                        last += 1
                        nodes.append((task << 40) + last)
                out.append(nodes)
                before = text
            yield pd.DataFrame({"word": batch["word"], name: out})

    # The task's own number sets its nodes apart; hash partitioning gives a rerun the same words.
    dealt = words.select("word", text.alias("text")).repartition(F.left("text", F.lit(SHARED))).sortWithinPartitions("text")
    return materialise(dealt.withColumn("task", F.spark_partition_id().cast("bigint")).mapInPandas(number, f"word string, {name} array<bigint>"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words that differ in one character inserted, deleted or replaced) and ``best``.

    ``words`` has distinct ``word``s with their ``n``. ``best`` is the near word of largest ``n``, ties to the
    smaller word, as a struct of ``less`` (minus its ``n``) and ``word``; NULL without near words.
    """
    tries = (words.join(trie_nodes(words, F.col("word"), "starts"), "word")
             .join(trie_nodes(words, F.reverse("word"), "ends"), "word").withColumn("size", F.length("word")))
    at = lambda nodes, i: F.get(nodes, i)
    # A character left out within a row of equal ones gives one shorter word, so the first of them stands for all.
    gap = lambda i: F.struct(at("starts", i).alias("start"), at("ends", F.col("size") - i - 1).alias("end"), F.lit(False).alias("whole"),
                             ((i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))).alias("shortens"))
    whole = lambda i: F.struct(at("starts", i).alias("start"), at("ends", F.col("size") - i).alias("end"), F.lit(True).alias("whole"), F.lit(False).alias("shortens"))
    places = F.sequence(F.lit(0), F.col("size") - 1)
    pairs = F.concat(F.transform(places, gap), F.transform(F.sequence(F.lit(0), F.col("size")), whole))
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "shortens")
    groups = (tries.select("word", "n", F.inline(pairs)).groupBy("start", "end").agg(F.sort_array(F.collect_list(member)).alias("met"))
              .where("size(met) > 1"))
    # Members come by falling count, so the first other one that is near is the best.
    near = lambda a: F.filter("met", lambda b: (a["word"] != b["word"]) & F.when(a["whole"], b["shortens"]).when(b["whole"], a["shortens"]).otherwise(True))
    found = (groups.select(F.explode(F.transform("met", lambda a: F.struct(a["word"].alias("word"), F.transform(near(a), lambda b: F.struct(b["less"].alias("less"), b["word"].alias("word"))).alias("near")))).alias("m"))
             .select("m.word", F.size("m.near").alias("n_near"), F.get("m.near", F.lit(0)).alias("best")).where("n_near > 0")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    return words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "best")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every distinct word in ``words`` (``word``, ``n``).

    A word's ``form`` is its near word of largest count, if that is at least ``ratio`` times its own; else it
    has none. ``root`` is where the forms lead in the end, the word itself if it has none. Counts grow along a
    chain by ``ratio``, so chains end after a few steps. An empty table gives an empty result; NULL words are left out.
    """
    words = materialise(words.where("word IS NOT NULL").select("word", "n"))
    led = F.col("best.less") <= -ratio * F.col("n")
    found = materialise(near_words(words).select("word", "n", "n_near", F.when(led, F.col("best.word")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the number of steps that a root is away.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
