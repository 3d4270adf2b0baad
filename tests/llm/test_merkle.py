"""Merkle manifests against trees that are built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fuelgrid.llm import merkle


def join(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and the siblings of each."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            start = i - i % 3
            proof += nodes[start:i] + nodes[i + 1 : start + 3]
        nodes, at = [join(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    trees = {}
    for doc_id, source, leaf in sorted(rows, key=lambda x: (x[1] is not None, (x[1] or "").encode(), x[0] is not None, x[0] or 0, x[2])):
        trees.setdefault(source, []).append((doc_id, leaf))
    built = [plain_tree([leaf for _, leaf in leaves]) for leaves in trees.values()]
    root, above = plain_tree([subroot for subroot, _ in built])
    return sorted(
        (str(doc_id), leaf, subroot, root, "".join(proof + outer))
        for leaves, (subroot, proofs), outer in zip(trees.values(), built, above, strict=True)
        for (doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    )


def manifest(spark, rows):
    return merkle.manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(3))


@pytest.mark.parametrize("depth", [1, 8])
def test_manifest_equals_whole_trees(spark, monkeypatch, depth):
    """One source holds most rows; others are null, empty, alone or named outside ASCII; rows repeat."""
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "BLOCK", 3**depth)
    rows = [(i, "hot", join(str(i))) for i in range(130)] + [(i, f"s{i % 7}", join(str(i))) for i in range(200, 230)]
    rows += [(2**60 + 1, None, join("a")), (None, None, join("b")), (5, "", join("c")), (6, "é", join("d")), (7, "z", join("e")), (7, "z", join("e"))]
    found = manifest(spark, rows).collect()
    assert sorted((str(x.doc_id), x.leaf, x.subroot, x.root, "".join(x.proof)) for x in found) == plain_manifest(rows)
    assert all(x.folded_root == x.root for x in found)


def test_one_row_and_none(spark):
    found = manifest(spark, [(1, "a", "leaf")]).first()
    assert (found.subroot, found.root, found.proof) == ("leaf", "leaf", [])
    assert manifest(spark, []).count() == 0


def test_changed_rows_do_not_lead_to_the_root(spark):
    # The changes are made up for the test.
    rows = spark.range(40).withColumn("source", F.lit("a")).withColumn("text", F.when(F.col("id") > 3, F.concat("id", F.lit("\n"))))
    sent = rows.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("text"))).withColumn(
        "received", merkle.row_digest(F.col("id"), F.when(F.col("id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))))
    found = merkle.manifest(sent, key="id", received="received").collect()
    assert {x.id for x in found if x.folded_root != x.root} == set(range(4, 40, 2))


def test_row_digest_tells_null_from_empty(spark):
    row = spark.sql("SELECT 12 AS a, 'é' AS b, '' AS c, CAST(NULL AS string) AS d").select(merkle.row_digest(*map(F.col, "abcd"))).first()
    assert row[0] == sha256("2:122:é0:-".encode()).hexdigest()
