"""From raw documents to training sequences: filters, duplicates, packing.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the same columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import content_sort, language, minhash, packing, toxicity
from comptoir.llm.queries import tokenizer_file
from comptoir.llm.scratch import scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language isn't toxic, by a model of the labelled documents."""
    model = toxicity.fitted(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.predicted_severity(docs, model, docs.columns).where("not toxic").select("record.*")


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages that the table names."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return language.predicted_languages(docs, language.fitted(known), docs.columns).where("not rejected").select("record.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return content_sort.one_of_each(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates; a text that shares only its doc_id with a copy stays."""
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id", "text_key")
    same = (docs["doc_id"] == dropped["doc_id"]) & (minhash.text_key(docs["text"]) == dropped["text_key"])
    return docs.hint("merge").join(dropped, same, "left_anti")


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of related documents."""
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_known_language),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
