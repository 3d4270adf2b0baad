"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before has kept and the folder of the tables, and returns a DataFrame.
All but the last return the columns of ``documents``. ``run`` writes each stage's
result as Parquet to the shared folder and reads it for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm import bpe, decontamination, jaccard, quality, substrings
from fuelgrid.llm.tables import free_name, saved, sent_if_small


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones takes for good."""
    net = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, net).where("score >= 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; all others stay."""
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest")))
    found = jaccard.near_duplicates(keyed.select(key, "text"), key=key)
    extra = saved(found.where((F.col("n_grams") > 0) & (F.col("component") != F.col(key))).select(key).distinct(), "copies")
    rest = keyed.join(sent_if_small(extra, 100), key, "left_anti")
    # Repeated rows are near copies too, and have one key.
    repeated = saved(found.where("n_grams > 0").groupBy(key).count().where("count > 1").select(key), "repeated")
    twice = sent_if_small(repeated, 100)
    single = rest.join(twice, key, "left_anti")
    return single.union(rest.join(twice, key, "left_semi").dropDuplicates([key])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of 35 words or more that occur more than once."""
    found = substrings.remove_repeated(docs, layout=True)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    key = free_name(docs, "leak_key")
    keyed = docs.withColumn(key, F.md5("text"))
    found = decontamination.find_contamination(keyed.select(key, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = saved(found.where(F.size("hit_words") > 0).select(key).distinct(), "leaks")
    return keyed.join(sent_if_small(leaks, 80), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_decode(docs, path).select("doc_id", "lang", "source", "ids", "decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
