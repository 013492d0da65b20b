"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import content_sort, embeddings, language, minhash, packing, pieces, slots, toxicity, url_filter, warc

#: Hosts and paths that the crawl leaves out, and exceptions.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of texts that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts, of which the largest doc_id stays."""
    return content_sort.content_groups(_table(spark, data_dir, "documents"), keep="largest").drop("record")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes."""
    placed = slots.balanced_shards(_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.decoded(pieces.encoded(_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as pieces of sequences of 1024 tokens, beside their lexical neighbours."""
    return packing.packed_sequences(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and class at a cosine of 0.93 within its label."""
    return embeddings.near_embeddings(_table(spark, data_dir, "embeddings"), threshold=0.93)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of the pages hold, read back from the archives."""
    chunks = warc.read_chunks(*warc.write_archives(_table(spark, data_dir, "pages")), data=False)
    read = F.col("record_type") == "response"
    return chunks.where("last").select(
        "page_id", F.when(read, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of toxic language in each document, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = toxicity.predicted_severity(docs, toxicity.fitted(docs, _table(spark, data_dir, "labels")))
    return found.select("record.doc_id", "grade", "expected_severity", "toxic")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of those that name theirs."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.predicted_languages(docs, language.fitted(docs.where(~held_out))).select("record.doc_id", "lang_pred", "score", "rejected")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of each page by the crawl's rules."""
    found = url_filter.judged_urls(_table(spark, data_dir, "pages"), URL_RULES, ["page_id"])
    return found.select("record.page_id", "host", "path", "rule", "verdict")
