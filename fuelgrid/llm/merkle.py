"""Merkle manifest: a tree of digests over a data set, with a proof for each row.

Every group of rows (a source) has a tree of its own, and the groups' roots form
one more tree. Each run of three consecutive nodes becomes the node above them.

Trees are cut into superblocks of 3**8 nodes. Going up, each superblock is reduced
to its top node, and the tops are the leaves of a tree that is smaller by that
factor. Going down, leaves are cogrouped with the nodes that their superblock's top
needs from outside: one pass over a superblock then finishes its reduction, joins
each leaf's own siblings with the outer ones, and folds the received digest up to
the root. No task holds more than one superblock, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.tables import saved, sent_if_small

RUN, DEPTH = 3, 8
BLOCK = RUN**DEPTH


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes; null is told from empty."""
    values = (column.cast("string") for column in columns)
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values]
    return F.sha2(F.concat(*parts), 256)


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels_of(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock, level by level; ``size`` is the number of leaves of the whole tree."""
    levels = [digests]
    while size > 1 and len(levels) <= DEPTH:
        below, size = levels[-1], -(-size // RUN)
        levels.append([joined(*below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def top_of(nodes: pd.DataFrame) -> pd.DataFrame:
    """A superblock's top node, with its place in the tree of tops."""
    nodes = nodes.sort_values("place")
    size = int(nodes["size"].iloc[0])
    top = levels_of(nodes["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["place"].iloc[:1] // BLOCK, "size": -(-size // BLOCK), "digest": top})


def with_outer(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Each node's siblings up to the root, and what its received digest folds to."""
    nodes = nodes.sort_values("place")
    levels = levels_of(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    above = list(outer["proof"].iloc[0])
    proofs, folded = [], []
    for at, digest in enumerate(nodes["received"].tolist()):
        proof = []
        for level in levels[:-1]:
            start = at - at % RUN
            proof += ["".join(level[start:at]), "".join(level[at + 1 : start + RUN])]
            at //= RUN
        proof += above
        for i in range(0, len(proof), 2):
            digest = joined(proof[i], digest, proof[i + 1])
        proofs.append(proof)
        folded.append(digest)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "key": nodes["key"], "digest": nodes["digest"], "proof": proofs, "folded": folded})


def placed(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with their ``place`` in their tree, counted from 0, and the tree's ``size``; and the largest size.

    Rows are sorted by ranges. A table with one row for each range and tree says how many come before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("id")), "leaves")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    counts = saved(counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "ranges")
    largest = counts.agg(F.max("size")).first()[0] or 0
    out = ranged.join(sent_if_small(counts, 100), ["tree", "range"]).withColumn("place", F.col("id") + F.col("shift"))
    return out.drop("range", "id", "shift"), largest


def tops(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The trees' nodes, their superblocks' tops, the tops of these, and so on to one node for each tree."""
    found = [nodes]
    while True:
        block = F.floor(F.col("place") / BLOCK)
        above = found[-1].select("tree", "place", "size", "digest").groupBy("tree", block.alias("block"))
        found.append(saved(above.applyInPandas(top_of, "tree string, place long, size long, digest string"), "tops"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return found


def proofs(found: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``key``, ``digest``, ``proof`` and ``folded`` of the lowest nodes of ``found``.

    ``roots`` has the ``proof`` of each ``tree``'s own root, in a tree of trees.
    """
    outer = roots.select("tree", F.lit(0).cast("long").alias("place"), "proof")
    for i, nodes in enumerate(reversed(found[:-1])):
        if i < len(found) - 2:
            nodes = nodes.withColumns({"key": F.lit(None).cast("string"), "received": F.col("digest")})
        inner = nodes.select("tree", "place", "size", "key", "digest", "received").groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        outer = inner.cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
            with_outer, "tree string, place long, key string, digest string, proof array<string>, folded string")
    return outer


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf", received: str | None = None) -> DataFrame:
    """One row for each of ``rows``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    Leaves are ordered by ``key`` within their ``group``, and equal keys by ``leaf``;
    nulls come first. Groups are ordered by their names' bytes, null first.
    ``subroot`` is the group's root and ``root`` that of all groups. ``proof`` holds,
    level by level, the digests before and after the node, each as one text, empty if
    there are none. ``folded_root`` is what the digest in ``received`` (the leaf itself
    if not given) and the proof lead to; it equals ``root`` only for an unchanged row.
    Repeated rows are leaves of their own. An empty table gives an empty manifest.
    Other columns are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), F.col(leaf).alias("digest"), F.coalesce(received or leaf, F.lit("")).alias("received"))
    leaves, largest = placed(leaves, "key", "digest")
    in_groups = tops(leaves.withColumn("key", F.col("key").cast("string")), largest)

    subroots = in_groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("digest").alias("received"))
    subroots, groups = placed(subroots, "key")
    overall = tops(subroots, groups)
    no_proof = F.array().cast("array<string>")
    above = saved(proofs(overall, overall[-1].select("tree", no_proof.alias("proof"))), "subroots")

    found = proofs(in_groups, above.select(F.col("key").alias("tree"), "proof"))
    roots = above.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("folded").alias("root"))
    return found.join(sent_if_small(roots, 250), "tree").select(
        F.col("key").cast(rows.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root"))
