r"""Benchmark passages in documents, by a prefix-filtered set join in DataFrame operations.

A document holds a benchmark window only if it holds all of its words, so it must
hold the rarest. Words are ordered by how often the documents have them; each
window's rarest word is its necessary prefix. Documents look only that word up,
discard places where the window would start before the text or end beyond it, and
compare the remaining ones with the window word by word.

The lookup, the bounds and the comparison follow the explosion of a text's words
within one stage, so no word of a document is ever shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.tables import saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows that are sent to every task at once; each takes about 300 bytes.
BLOCK = 100_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z as a to z; null has none."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.split(F.regexp_replace(F.coalesce(lowered, F.lit("")), rf"\A{SEPARATORS}", ""), SEPARATORS)


def with_words(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the text's words in ``words``."""
    last_empty = (F.element_at("split", -1) == "").cast("int")
    return df.withColumn("split", words_of(F.col(text))).withColumn("words", F.slice("split", F.lit(1), F.size("split") - last_empty)).drop("split")


def windows(benchmark: DataFrame, length: int, item: str, text: str) -> DataFrame:
    """``window``, its words, and ``items``, the items that hold it; a shorter item is one window."""
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - length + 1, F.lit(1)))
    rows = with_words(benchmark, text).where(size > 0).select(item, F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(length)))).alias("window"))
    return rows.groupBy("window").agg(F.collect_set(F.col(item).cast("string")).alias("items"))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``documents`` with the benchmark windows that occur in each whole text.

    A window is ``length`` consecutive words of an item. Added columns:
    ``n_words``; ``hit_words``, the sorted indexes (from 0) of words inside any
    occurrence; ``items``, the sorted ids, as strings, of items with occurring
    windows. Null and empty texts on either side have no words and no hits. Equal
    texts get equal results, repeated items count once, null item ids are left out.
    Columns of ``documents`` with the names of added ones are replaced, all others stay.
    """
    found = saved(windows(benchmark.select(item, item_text), length, item, item_text), "windows")
    texts = with_words(documents.select(F.col(text).alias("text")), "text").select(F.md5("text").alias("digest"), "words")

    # Outer explosions below: for inner ones Spark filters out empty texts first, splitting each text again to do so.
    # The tables sent to the tasks hold BLOCK windows at most; a larger benchmark takes several turns.
    blocks = 1 + found.count() // BLOCK
    hits = None
    for block in range(blocks):
        part = found.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        vocabulary = part.select(F.explode("window").alias("word")).distinct()
        counts = texts.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
        rarity = part.select("window", "items", F.posexplode("window").alias("offset", "word")).join(counts, "word")
        prefix = rarity.groupBy("window", "items").agg(F.min(F.struct("count", "word", "offset")).alias("first"), F.count(F.lit(1)).alias("known"))
        # A word that no document has leaves its windows without a match.
        prefix = saved(prefix.where(F.col("known") == F.size("window")).select("window", "items", "first.word", "first.offset"), "prefixes")
        places = texts.select("digest", "words", F.posexplode_outer("words").alias("at", "word")).join(F.broadcast(prefix), "word")
        start, size = F.col("at") - F.col("offset"), F.size("window")
        inside = (start >= 0) & (start + size <= F.size("words"))
        places = places.where(inside).where(F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
        places = places.select("digest", "items", F.explode(F.sequence(start, start + size - 1)).alias("hit"))
        hits = places if hits is None else hits.union(places)
    hits = hits.groupBy("digest").agg(F.collect_set("hit").alias("hits"), F.collect_set("items").alias("found"))
    hits = hits.select("digest", F.array_sort("hits").alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"))

    kept = [name for name in documents.columns if name.lower() not in ("n_words", "hit_words", "items")]
    # Numbered until the end, so that no column of the caller's clashes with one used here.
    numbered = [F.col(name).alias(f"own{i}") for i, name in enumerate(kept)]
    rows = with_words(documents.select(*numbered, F.col(text).alias("text")), "text").withColumn("digest", F.md5("text"))
    rows = rows.select(*(f"own{i}" for i in range(len(kept))), "digest", F.size("words").cast("long").alias("n_words"))
    out = rows.join(hits, "digest", "left")
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    own = [F.col(f"own{i}").alias(name) for i, name in enumerate(kept)]
    return out.select(*own, "n_words", F.coalesce("hit_words", none[0]).alias("hit_words"), F.coalesce("items", none[1]).alias("items"))
