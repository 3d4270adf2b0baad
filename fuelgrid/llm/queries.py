"""The package's operators applied to the stored tables, with results that are easy to compare.

Each query takes the session and the folder of the tables, and returns one row
per document or page: counts and digests of what the operator made of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm import bpe, decontamination, jaccard, licenses, likelihood, quality, substrings, token_counts


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens and digests of the token ids and of the decoded text of each document."""
    found = bpe.encode_and_decode(documents(spark, sf_dir), tokenizer_path())
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    texts = documents(spark, sf_dir)
    found = token_counts.count_tokens(texts, tokenizer_path()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens"
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document, by a network that has seen none of the held-out third of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    texts = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    found = quality.score_quality(texts, quality.train(texts, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan_licenses(documents(spark, sf_dir))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "matched")), ",").alias("labels"),
        "score",
    )


def dedup_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, how many stood in repeated passages, and a digest of the others."""
    found = substrings.remove_repeated(documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingles of each document and the smallest id that near-duplicate links reach from it."""
    found = jaccard.near_duplicates(documents(spark, sf_dir))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and a digest of those items' ids."""
    found = decontamination.find_contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def score_document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document, by models that have seen none of the held-out seventh of the ids."""
    texts = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    language = likelihood.learn(texts.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = likelihood.score_texts(texts, language)
    train_tokens = F.lit(language.train_tokens).cast("long").alias("train_tokens")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
