"""URL filter: lists of host and path rules and of whole URLs, behind a blocked Bloom filter.

Every URL gives a few keys: its canonical form, and its parent hosts with the
starts of its path, as long as those of the rules. A Bloom filter of the listed keys
drops almost all keys that no list holds. Those that pass meet the lists in an
exact hash join, which removes the false positives.

The filter is blocked: a key sets one bit in each of the eight 64-bit words of a
single 64-byte block, so a test reads one cache line. Spark builds the blocks with
``bit_or``, and their number has a fixed bound; a longer list makes more false
positives, never wrong verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.tables import saved, sent_if_small

#: Bits of the filter for each listed key.
KEY_BITS = 12
#: Blocks of 64 bytes that the filter has at most (16 MB).
MAX_BLOCKS = 1 << 18
WORDS = 8
RESULTS = ["host", "path", "rule", "listed", "verdict"]


def host_of(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, with A to Z as a to z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host, path and query without scheme, default port, fragment, ``utm_`` settings and closing slash.

    Null for null and for texts without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.startswith("utm_")), "&")
    place = F.concat(F.regexp_replace(host_of(url), r":(80|443)\z", ""), F.regexp_replace(path_of(url), r"/\z", ""))
    return F.when(url.contains("://"), F.concat(place, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, F.lit(" "), path)


def places(keys: pa.Array, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block, and the bit that it has in each of the block's words."""
    hashes = np.array([xxhash.xxh3_128_intdigest(key).to_bytes(16, "little") for key in keys.to_pylist()], "S16")
    parts = np.frombuffer(hashes.tobytes(), np.uint64).reshape(-1, 2)
    shifts = np.arange(0, 6 * WORDS, 6, dtype=np.uint64)
    return (parts[:, 0] % np.uint64(blocks)).astype(np.int64), np.uint64(1) << ((parts[:, 1:] >> shifts) & np.uint64(63))


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the column ``key``, as an array of blocks by words."""
    blocks = min(MAX_BLOCKS, 1 + keys.count() * KEY_BITS // (64 * WORDS))
    names = [f"w{i}" for i in range(WORDS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = places(batch.column(0), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *map(pa.array, np.ascontiguousarray(bits.T).view(np.int64))], names=["block", *names])

    placed = keys.select("key").mapInArrow(place, "block long, " + ", ".join(f"{x} long" for x in names))
    rows = placed.groupBy("block").agg(*(F.bit_or(x).alias(x) for x in names)).toArrow()
    out = np.zeros((blocks, WORDS), np.uint64)
    out[rows["block"].to_numpy()] = np.stack([rows[x].to_numpy() for x in names], 1).view(np.uint64)
    return out


def possible_hits(keys: DataFrame, bloom: np.ndarray) -> DataFrame:
    """The rows of ``keys`` (url, key) whose key may be in the filter."""
    sent = keys.sparkSession.sparkContext.broadcast(bloom)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = places(batch.column("key"), len(sent.value))
            yield batch.filter(pa.array(((sent.value[block] & bits) == bits).all(axis=1)))

    return keys.mapInArrow(test, keys.schema)


def keys_of(urls: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """``url`` and each ``key`` under which a list could hold it.

    ``shapes`` are the rules' numbers of host labels and lengths of path, so even a
    very long URL has no more keys than that.
    """
    split = urls.select("url", F.split(host_of(F.col("url")), r"\.").alias("labels"), path_of(F.col("url")).alias("path"))
    keys = [
        F.when(
            (F.size("labels") >= labels) & (F.length("path") >= length),
            rule_key(F.array_join(F.slice("labels", -labels, labels), "."), F.substring("path", 1, length)),
        )
        for labels, length in shapes
    ]
    found = split.select("url", F.explode(F.array(canonical(F.col("url")), *keys)).alias("key"))
    return found.where("key IS NOT NULL")


def filter_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``listed`` and ``verdict``, which replace columns of these names.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest rule wins,
    then that with the longer host, then block. ``listed`` has a column ``url``; URLs
    whose canonical form is among them are blocked if no rule fits. All others are
    allowed, also null and texts without ``://``; these have an empty host and path.
    Rules and listed URLs with a null are ignored; either table may be empty.
    Repeated pages are each returned.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct()
    ranked = rules.select(
        rule_key(F.col("host"), F.col("path")).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), "verdict", F.concat("host", "path").alias("rule")).alias("rule"),
    )
    urls = listed.select(canonical(F.col("url")).alias("key")).dropna().distinct()
    entries = ranked.groupBy("key").agg(F.max("rule").alias("rule")).union(urls.select("key", F.lit(None).cast(ranked.schema["rule"].dataType)))
    entries = saved(entries, "url_lists")

    distinct = pages.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
    possible = possible_hits(keys_of(distinct, [tuple(x) for x in shapes.collect()]), bloom_filter(entries))
    found = possible.join(sent_if_small(entries, 200), "key").groupBy("url").agg(
        F.max("rule").alias("rule"), F.bool_or(F.col("rule").isNull()).alias("listed"))
    found = saved(found, "url_verdicts")

    taken = set(RESULTS)
    kept = [name for name in pages.columns if name.lower() not in taken]
    rows = pages.select(F.struct(*pages.columns).alias("page"), F.col(url).alias("url"))
    out = rows.join(sent_if_small(found, 200), "url", "left")
    in_list = F.coalesce("listed", F.lit(False))
    return out.select(
        *(F.col("page").getField(name).alias(name) for name in kept),
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("rule.rule").alias("rule"), in_list.alias("listed"),
        F.coalesce("rule.verdict", F.when(in_list, "block").otherwise("allow")).alias("verdict"),
    )
