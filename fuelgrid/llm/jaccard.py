"""Exact Jaccard join on word n-grams by vertical partitioning.

1. The n-gram order is cut into fragments. Each fragment counts, for its own
   n-grams, how many sets hold them. Those that no other set holds can't add to
   any overlap. A set that keeps less than the threshold's share of its n-grams
   has no partner; most sets drop out here.
2. Partners share one of their rarest n-grams (the prefix). Each such n-gram's
   sets are first paired with one leader only, the set with the fewest n-grams of
   its own. A group of near copies thus costs as many pairs as it has members.
3. A pair's overlap is counted in each fragment apart and summed.
4. Then sets that share a prefix n-gram but aren't connected yet are paired with
   one another, unless their overlaps with the leader rule a link out. This
   completes the components.

Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.batches import slices, texts_of
from fuelgrid.llm.components import components
from fuelgrid.llm.hashing import LOWER, WordHashes, run_hashes
from fuelgrid.llm.tables import saved

#: Bytes of text for each fragment of the counting step; a fragment's n-grams fit into one task.
FRAGMENT_BYTES = 4 << 20
#: Bytes of text that a task cuts at once, and words whose hashes it keeps.
BLOCK_BYTES, KNOWN_WORDS = 4 << 20, 150_000
#: Fragments in which the overlaps of pairs are counted.
PARTS = 4


def gram_set(text: bytes, size: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct n-grams; a shorter text is one n-gram, an empty one has none."""
    words = text.translate(LOWER).split()
    return np.unique(run_hashes(known.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def gram_sets(documents: DataFrame, text: str, size: int) -> DataFrame:
    """``documents`` without the text, with ``set`` (a digest; null if empty) and ``n_grams``."""
    kept = [name for name in documents.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(KNOWN_WORDS)
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                sets = [gram_set(value, size, known) for value in texts_of(part.column(text))]
                digests = pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary())
                arrays = [*map(part.column, kept), digests, pa.array([len(x) for x in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "set", "n_grams"])

    schema = documents.select(*kept).schema.add("set", "binary").add("n_grams", "long")
    return documents.mapInArrow(run, schema)


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut into one binary for each of ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers in all binaries of ``column``, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def cut_grams(documents: DataFrame, text: str, size: int) -> DataFrame:
    """``block``, ``fragment``, ``head``, ``grams`` and ``owners``: a row for each fragment that a block of texts has n-grams in.

    So there are never more rows than n-grams, however many fragments the order is cut into.
    """
    volume = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    fragments = 1 + volume // FRAGMENT_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's n-grams by fragment, with the place of the set that each belongs to."""
        known, block = WordHashes(KNOWN_WORDS), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                sets = [gram_set(value, size, known) for value in texts_of(part.column(text))]
                sets = list({xxhash.xxh3_128_digest(x.tobytes()): x for x in sets if len(x)}.items())
                if not sets:
                    continue
                lengths = np.array([len(x) for _, x in sets], np.uint32)
                grams = np.concatenate([x for _, x in sets])
                place = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                used, starts = np.unique(place[order], return_index=True)
                head = b"".join(digest for digest, _ in sets) + lengths.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(np.full(len(used), block)),
                    "fragment": pa.array(used),
                    "head": pa.array([head, *[None] * (len(used) - 1)], pa.binary()),
                    "grams": packed(grams[order], starts),
                    "owners": packed(np.repeat(np.arange(len(sets), dtype=np.uint32), lengths)[order], starts),
                })
                block += 1

    return documents.select(text).mapInArrow(cut, "block long, fragment int, head binary, grams binary, owners binary")


def shared_grams(documents: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """Sets that may have a partner: ``set``, ``n``, and ``grams``, those that other sets hold too, rarest first."""

    def count(rows: pa.Table) -> pa.Table:
        """Each block's n-grams that several sets hold, and in how many (at most 2**32 - 1)."""
        grams = unpacked(rows["grams"], np.uint64)
        order = np.argsort(grams, kind="stable")
        ranked = grams[order]
        ends = np.concatenate([np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, [len(ranked)]])
        runs = np.diff(ends, prepend=0)
        held = np.empty(len(grams), np.uint32)
        held[order] = np.repeat(runs, runs)
        keep = held > 1
        sizes = pc.binary_length(rows["grams"]).to_numpy() // 8
        starts = np.concatenate([[0], np.cumsum(keep)])[np.cumsum(sizes) - sizes]
        return pa.table({
            "block": rows["block"], "head": rows["head"], "grams": packed(grams[keep], starts),
            "owners": packed(unpacked(rows["owners"], np.uint32)[keep], starts), "held_by": packed(held[keep], starts),
        })

    def gather(rows: pa.Table) -> pa.Table:
        """The block's sets that keep enough of their n-grams."""
        head = rows["head"].drop_null()[0].as_py()
        k = len(head) // 20
        lengths = np.frombuffer(head, np.uint32, offset=16 * k)
        owner, grams, held_by = unpacked(rows["owners"], np.uint32), unpacked(rows["grams"], np.uint64), unpacked(rows["held_by"], np.uint32)
        enough = np.bincount(owner, minlength=k) >= threshold * lengths - 1e-6
        keep = enough[owner]
        owner, grams, held_by = owner[keep], grams[keep], held_by[keep]
        order = np.lexsort((grams, held_by, owner))
        left = np.flatnonzero(enough)
        offsets = np.concatenate([np.searchsorted(owner[order], left), [len(owner)]]).astype(np.int32)
        return pa.table({
            "set": pa.array([head[16 * i : 16 * i + 16] for i in left], pa.binary()),
            "n": pa.array(lengths[left].astype(np.int64)),
            "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[order].view(np.int64))),
        })

    counted = cut_grams(documents, text, size).groupBy("fragment").applyInArrow(count, "block long, head binary, grams binary, owners binary, held_by binary")
    counted = counted.where("head IS NOT NULL OR octet_length(grams) > 0")
    found = counted.groupBy("block").applyInArrow(gather, "set binary, n long, grams array<long>")
    return found.groupBy("set").agg(F.first("n").alias("n"), F.first("grams").alias("grams"))


def least_overlap(n: Column, other: Column, percent: int) -> Column:
    """The smallest overlap of sets of these sizes that reaches the threshold."""
    return F.ceil((n + other) * percent / (100.0 + percent) - 1e-6)


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (left, right) with their sizes and ``common``, their overlap: counted by fragment and summed."""
    part = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.filter("grams", lambda g: F.pmod(g, F.lit(PARTS)) == p))
    cuts = sets.select("set", "n", F.posexplode(part).alias("part", "grams"))
    left = pairs.join(cuts.toDF("left", "n", "part", "grams"), "left")
    both = left.join(cuts.toDF("right", "other_n", "part", "other_grams"), ["right", "part"])
    return both.groupBy("left", "right", "n", "other_n").agg(F.sum(F.size(F.array_intersect("grams", "other_grams"))).alias("common"))


def linked(found: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap reaches the threshold."""
    return found.where(F.col("common") * 100 >= (F.col("n") + F.col("other_n") - F.col("common")) * percent).select("left", "right")


def near_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that are linked with others."""
    unshared = F.col("n") - F.size("grams")
    prefix = (F.col("n") - F.ceil(F.col("n") * percent / 100.0 - 1e-6) + 1 - unshared).cast("int")
    keys = sets.select("set", "n", F.size("grams").alias("shared"), F.posexplode(F.slice("grams", F.lit(1), F.greatest(prefix, F.lit(0)))).alias("at", "gram"))
    keys = saved(keys.withColumn("rest", F.col("shared") - F.col("at")).drop("at"), "prefixes")
    leaders = keys.groupBy("gram").agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own"), "set", "n", "shared")).alias("x"))

    def fits(n: str, shared: str, other_n: str, other_shared: str) -> Column:
        return F.least(shared, other_shared) >= least_overlap(F.col(n), F.col(other_n), percent)

    leaders = leaders.select("gram", F.col("x.set").alias("leader"), F.col("x.n").alias("m"), F.col("x.shared").alias("held"))
    keys = saved(keys.join(leaders, "gram"), "led")
    stars = keys.where((F.col("set") != F.col("leader")) & fits("n", "shared", "m", "held"))
    tested = saved(overlaps(stars.select(F.col("set").alias("left"), F.col("leader").alias("right")).distinct(), sets), "overlaps")
    links = linked(tested, percent)
    labels = components(links)

    placed = keys.join(labels.toDF("set", "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    placed = placed.join(tested.select(F.col("left").alias("set"), F.col("right").alias("leader"), "common"), ["set", "leader"], "left")
    # What a set has in common with the leader; unknown if their sizes ruled out a link.
    common = F.when(F.col("set") == F.col("leader"), F.col("shared")).otherwise(F.col("common"))
    placed = saved(placed.select("gram", "set", "n", "shared", "rest", "component", common.alias("common")), "placed")
    sizes = placed.groupBy("gram", "component").count().groupBy("gram")
    largest = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("k")).where("k > 1")
    open_ = placed.join(largest.drop("k"), "gram").where("component != largest")
    right = placed.toDF("gram", "right", "m", "held", "other_rest", "beside", "other_common")
    # Two sets share at most what both have of the leader, and what both have besides.
    most = F.least("common", "other_common") + F.least(F.col("shared") - F.col("common"), F.col("held") - F.col("other_common"))
    unknown = F.col("common").isNull() | F.col("other_common").isNull()
    near_enough = unknown | (most >= least_overlap(F.col("n"), F.col("m"), percent))
    # Of two sets outside the largest component, only the smaller looks for the other.
    once = (F.col("beside") == F.col("largest")) | (F.col("set") < F.col("right"))
    # At the first n-gram that two sets share, both must have enough left from there on.
    rest = open_.join(right, "gram").where((F.col("component") != F.col("beside")) & once & fits("n", "rest", "m", "other_rest") & near_enough)
    more = overlaps(rest.select(F.col("set").alias("left"), "right").distinct(), sets)
    return components(links.union(linked(more, percent)))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_grams`` and ``component`` of each document.

    Documents are linked when their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100. Words are runs of bytes other than
    ASCII white space, with A to Z as a to z. A shorter text is one n-gram.
    ``component`` is the smallest key that links reach, the document's own
    included. Null, empty and blank texts have no n-grams and no links. Repeated
    rows are linked with each other and each returned; null keys never win.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    placed = saved(gram_sets(rows, "text", size), "sets")
    sets = saved(shared_grams(rows, "text", size, percent / 100), "shared")
    labels = near_sets(sets, percent)
    found = placed.join(labels.toDF("set", "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = found.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("lowest"))
    out = found.join(lowest, "component", "left")
    return out.select(F.col("key").alias(key), "n_grams", F.coalesce("lowest", "key").alias("component"))
