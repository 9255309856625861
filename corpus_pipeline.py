"""Prepare a training corpus from a table of documents, in five stages.

Each stage reads what the one before it wrote and returns documents again; the last
returns them encoded, with the text that the token ids decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinspark.llm import language, mixing, personal_data, simhash, trie_bpe
from clinspark.session import run_dir
from clinspark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; its name replaces the stated one.

    Texts without a letter, for which no language can be told, go. If no document states its
    language, none can be learnt, and the others stay as they are.
    """
    model = language.fit(docs.where(~F.coalesce(language.is_held_out(F.col("doc_id")), F.lit(False))))
    if not model.languages:
        return docs.where(F.col("text").rlike(language.JAVA_LETTERS))
    found = language.identify(docs.select("text", F.struct("*").alias("doc")), model, keep=["doc"]).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[(F.col("lang_pred") if c == "lang" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken from each source up to its share of all words, repeated where it needs more than it has."""
    return mixing.apply_mixture(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed as little-endian unsigned 32-bit integers, and the text they decode to."""
    return trie_bpe.encode_and_decode(docs, trie_bpe.load_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_per_group),
    ("personal data", without_personal_data),
    ("source mixture", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is stored before the next one reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
