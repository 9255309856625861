"""The text operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinspark.llm import (language, licences, mixing, personal_data, pseudo_likelihood, quality, repeated_spans, resampling, simhash,
                           spelling, trie_bpe, vectors)
from clinspark.sources.tables import read_table


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    done = trie_bpe.encode_and_decode(read_table(spark, folder, "documents"), trie_bpe.load_vocabulary())
    return done.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts per kind, all spans, and a digest of the exactly defined ones."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = [kind.name for kind in personal_data.KINDS if kind.base]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda name: F.filter("spans", lambda s: s["kind"] == name)
    counts = [F.size(of_kind(name)).cast("bigint").alias(f"n_{name}") for name in base]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents; a fixed quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", language.is_held_out(F.col("doc_id")))
    return language.identify(docs, language.fit(docs.where("NOT held_out")), keep=["doc_id", "held_out"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = vectors.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of all documents and the group of near duplicates each belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of all documents, the rules they fail, and whether the current policy keeps them."""
    entries = quality.ledger(read_table(spark, folder, "documents"))
    return entries.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~quality.passes("base")).alias("base_failed"), quality.passes("v2").alias("kept"), "failed")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents: where they stand, their labels and how well they agree."""
    return licences.scan(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs sources 1, 2, 3 in turn."""
    return mixing.mix(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of all documents fit their surroundings, by a network trained on all of them."""
    docs = read_table(spark, folder, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)).withColumnRenamed("id", "doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of the benchmark texts, drawn by importance."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(docs, target, percent=10, longest=1).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of all documents lie in passages of 35 words or more that occur twice, and a digest of the others."""
    done = repeated_spans.remove_repeated_spans(read_table(spark, folder, "documents"), window=35)
    return done.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the longer words of all documents; one in 31 words loses a letter first, as misspelt ones do."""
    words = spelling.count_words(read_table(spark, folder, "documents"), drop_one_in=31)
    return spelling.spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
