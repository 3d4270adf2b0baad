"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The search is exact. Anchors are clustered by direction. For each cluster, the
candidates of a task are sorted once by an upper bound of their score that holds for
all members: the angle to a member is at least the angle to the centre less the
cluster's radius. Every member walks that shared list, and stops where the bound
proves that nothing further on can enter its result.

Anchors are taken in blocks of a fixed number, and each block meets every candidate
once. Candidates come in rounds that grow fourfold. The least scores that count after
one round are known in the next, so that a task returns few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.tables import Sent, saved
from fuelgrid.session import output_dir

#: Anchors that are sent to the tasks at once.
ANCHORS = 1 << 15
#: Members of a cluster on average.
MEMBERS = 64
#: Candidates of the first round, and by how much the rounds grow.
FIRST_ROUND, GROWTH = 1 << 15, 4
#: Candidates of a shared list, and those that a walk scores at a time.
LIST, STRIDE = 1 << 14, 1 << 10
FOUND = "anchor long, slot int, id long, score long"


@dataclass
class Cluster:
    """Anchors that share one list: where they are in the block, their centre and its largest angle to one of them."""

    members: np.ndarray
    centre: np.ndarray
    radius: float


@dataclass
class Search:
    """What a block of anchors looks for.

    Each anchor has a few slots. A slot takes the ``keep`` best rows of the anchor's
    own label (``same``) or of other labels, with a score from ``low`` to ``high``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[Cluster]
    same: bool
    keep: int
    low: np.ndarray
    high: np.ndarray


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero stays zero) and lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def cluster(vectors: np.ndarray, rounds: int = 5) -> list[Cluster]:
    """Spherical k-means; which clusters it finds affects the speed, never the result."""
    units, lengths = directions(vectors)
    k = max(1, len(vectors) // MEMBERS)
    centres = units[np.linspace(0, len(units) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = directions(np.where(sums.any(axis=1)[:, None], sums, centres))[0]
    nearest = np.argmax(units @ centres.T, axis=1)
    out = []
    for i in np.unique(nearest):
        members = np.flatnonzero(nearest == i)
        angles = np.arccos(np.clip(units[members] @ centres[i], -1, 1))
        out.append(Cluster(members, centres[i], float(angles[lengths[members] > 0].max(initial=0))))
    return out


def best(keys: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` largest of each row."""
    return np.partition(keys, keys.shape[1] - keep, axis=1)[:, -keep:]


def walk(search: Search, group: Cluster, ids: np.ndarray, labels: np.ndarray, units: np.ndarray, lengths: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
    """The best rows of a list of candidates, sorted by id, for each slot of the cluster's members."""
    angles = np.arccos(np.clip(units @ group.centre, -1, 1)) - group.radius
    bound = lengths * np.cos(np.maximum(angles, 0))
    order = np.argsort(-bound, kind="stable")
    # Rounding must never make a bound too low.
    bound = bound[order] + 1e-6 * lengths.max()
    going, n = group.members, len(ids)
    own = search.vectors[group.members]
    reach = np.linalg.norm(own, axis=1)
    slots = search.low.shape[1]
    low = search.low[group.members].copy()
    # A key orders by score, then by smaller id; -1 in its place means none.
    none = np.iinfo(np.int64).min
    kept = np.full((len(going), slots, search.keep), none)
    live = np.arange(len(going))
    for at in range(0, n, STRIDE):
        live = live[reach[live] * bound[at] >= low[live].min(axis=1)]
        if not len(live):
            break
        here = order[at : at + STRIDE]
        scores = (own[live] @ vectors[here].T).astype(np.int64)
        members = group.members[live]
        alike = search.labels[members][:, None] == labels[here]
        fits = (alike if search.same else ~alike) & (search.ids[members][:, None] != ids[here])
        keys = scores * LIST + (LIST - 1 - here)
        for slot in range(slots):
            inside = fits & (scores >= low[live, slot][:, None]) & (scores <= search.high[members, slot][:, None])
            some = np.flatnonzero(inside.any(axis=1))
            if len(some):
                rows = live[some]
                both = np.concatenate([kept[rows, slot], np.where(inside[some], keys[some], none)], axis=1)
                kept[rows, slot] = best(both, search.keep)
                last = kept[rows, slot].min(axis=1)
                low[rows, slot] = np.where(last > none, np.maximum(low[rows, slot], last // LIST), low[rows, slot])
    member, slot, _ = found = np.nonzero(kept > none)
    keys = kept[found]
    yield search.ids[group.members[member]], slot, ids[LIST - 1 - keys % LIST], keys // LIST


def dense(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).astype(np.float64).reshape(-1, size)


def look_up(candidates: DataFrame, search: Search) -> DataFrame:
    """The rows of ``candidates`` that may be in a slot's result (anchor, slot, id, score)."""
    sent = Sent(candidates.sparkSession, search)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, LIST):
                part = batch.slice(at, LIST)
                if rows + part.num_rows > LIST:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = sent.value
        for rows in lists(batches):
            rows = rows.sort_by("id").combine_chunks()
            vectors = dense(rows["vector"].combine_chunks(), search.vectors.shape[1])
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for group in search.clusters:
                for anchor, slot, found, score in walk(search, group, ids, labels, *directions(vectors), vectors):
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(slot.astype(np.int32)), pa.array(found), pa.array(score)], names=["anchor", "slot", "id", "score"])

    return candidates.mapInArrow(run, FOUND)


def ranked(found: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` rows of each slot, with their ``rank``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def in_rounds(rounds: list[DataFrame], search: Search) -> DataFrame:
    """Each slot's result over all rounds; ``search`` learns the least scores that count."""
    found = None
    at = {int(x): i for i, x in enumerate(search.ids)}
    for i, candidates in enumerate(rounds):
        new = look_up(candidates, search)
        found = saved(ranked(new if found is None else found.drop("rank").union(new), search.keep), "found")
        if i < len(rounds) - 1:
            # One number for each slot of this block of anchors.
            full = found.where(F.col("rank") == search.keep).select("anchor", "slot", "score").toArrow().to_pydict()
            rows = [at[x] for x in full["anchor"]]
            search.low[rows, full["slot"]] = np.maximum(search.low[rows, full["slot"]], full["score"])
    return found


def mine(
    rows: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products of the vectors' components, each multiplied by ``scale``
    and rounded down; they are exact below 2**48. Higher ones come first, then smaller
    ids. The rows where ``anchor`` holds are anchors. An anchor's positives are the
    first ``positives`` other rows of its label. For each, the first ``negatives`` rows
    of other labels are returned whose score is at most the positive's and at least
    ``least_percent`` of it. Fewer are returned where there are fewer.

    Rows with a null key, label or vector, or with a null or non-finite component,
    take no part. Shorter vectors are filled up with zeros. Of rows that share a key,
    the one with the smallest label, then vector, counts. Labels are whole numbers.
    """
    spark = rows.sparkSession
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    valid = valid.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    unique = saved(valid.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    total, size, anchors = unique.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()

    # A row's place in [0, 1) decides its round, and an anchor's place its block.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    ends = [min(1.0, FIRST_ROUND / max(total, 1))]
    while ends[-1] < 1:
        ends.append(min(1.0, ends[-1] * GROWTH))
    turn = sum(((place >= end).cast("int") for end in ends[:-1]), F.lit(0))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size or 0) - F.size("vector")))
    path = output_dir(spark, "llm/rounds")
    unique.select("id", "label", padded.alias("vector"), "anchor", turn.alias("turn")).write.partitionBy("turn").parquet(path)
    dealt = spark.read.schema("id long, label long, vector array<double>, anchor boolean, turn int").parquet(path)
    rounds = [dealt.where(F.col("turn") == i).select("id", "label", "vector") for i in range(len(ends))]

    blocks = -(-anchors // ANCHORS)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for i in range(blocks):
        block = dealt.where("anchor").where(F.floor(place * blocks) == i).select("id", "label", "vector").toArrow()
        if not block.num_rows:
            continue
        vectors = dense(block["vector"].combine_chunks(), size)
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        lowest, highest = np.iinfo(np.int64).min // (2 * LIST), np.iinfo(np.int64).max // (2 * LIST)
        every = np.full((len(ids), 1), lowest), np.full((len(ids), 1), highest)
        groups = cluster(vectors)
        near = in_rounds(rounds, Search(ids, labels, vectors, groups, True, positives, *every))

        # Each positive is a slot; one without a positive has room for no score.
        scores = near.select("anchor", "rank", "score").toArrow().to_pydict()
        at = {int(x): i for i, x in enumerate(ids)}
        high = np.full((len(ids), positives), lowest)
        high[[at[x] for x in scores["anchor"]], np.array(scores["rank"], int) - 1] = scores["score"]
        low = np.where(high > lowest, -(-high * least_percent // 100), highest)
        hard = in_rounds(rounds, Search(ids, labels, vectors, groups, False, negatives, low, high))
        pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        out = out.union(hard.join(pairs, ["anchor", "slot"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
