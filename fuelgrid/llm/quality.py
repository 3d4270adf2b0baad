"""Text quality by a byte-level convolutional network, in numpy.

A text is read as overlapping chunks of ``WIDTH`` bytes, one every ``STRIDE``
bytes, from its first byte to its last. Learned filters respond to each chunk;
their responses are max-pooled over sections of ``SECTION`` bytes and then, as
mean and as maximum, over the text. A logistic unit makes one probability of
them. No vocabulary, language or length is presupposed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.batches import texts_of, with_results
from fuelgrid.llm.tables import Sent

WIDTH, STRIDE, SECTION, FILTERS = 8, 4, 256, 16
#: Sections that are convolved at once, so that responses stay in the processor's cache.
BLOCK = 256
#: Bytes of text that a task scores at once.
BATCH_BYTES = 1 << 20


class Network(NamedTuple):
    filters: np.ndarray  # weight by place in the chunk, byte and filter
    bias: np.ndarray
    mix: np.ndarray  # of the mean and the maximum of each filter
    offset: np.ndarray


def sections(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' sections, one a row, each with the bytes its last chunks need beyond it; each text's first row."""
    counts = np.array([max(1, -(-len(text) // SECTION)) for text in texts])
    data = b"".join(text.ljust(n * SECTION, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
    rows = np.frombuffer(data, np.uint8).reshape(-1, SECTION)
    beyond = np.roll(rows[:, : WIDTH - STRIDE], -1, axis=0)
    beyond[np.cumsum(counts) - 1] = 0
    return np.hstack([rows, beyond]), np.cumsum(counts) - counts


def respond(net: Network, rows: np.ndarray) -> np.ndarray:
    """The filters' responses: section, chunk, filter."""
    out = np.broadcast_to(net.bias, (len(rows), SECTION // STRIDE, FILTERS)).copy()
    for place, weights in enumerate(net.filters):
        out += weights.take(rows[:, place : place + SECTION : STRIDE], axis=0)
    return out


def combine(net: Network, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's probability and the features that it is made of."""
    counts = np.diff([*first, len(pooled)])[:, None]
    features = np.hstack([np.add.reduceat(pooled, first) / counts, np.maximum.reduceat(pooled, first)])
    return 1 / (1 + np.exp(-np.clip(features @ net.mix + net.offset, -30, 30))), features


def score(net: Network, texts: list[bytes]) -> np.ndarray:
    """Each whole text's probability of being good."""
    rows, first = sections(texts)
    pooled = [respond(net, rows[at : at + BLOCK]).max(axis=1) for at in range(0, len(rows), BLOCK)]
    return combine(net, np.maximum(np.concatenate(pooled), 0), first)[0]


def gradients(net: Network, texts: list[bytes], labels: np.ndarray) -> Network:
    """Of the mean cross-entropy."""
    rows, first = sections(texts)
    response = respond(net, rows)
    best = response.argmax(axis=1)
    top = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
    pooled = np.maximum(top, 0)
    chance, features = combine(net, pooled, first)
    error = ((chance - labels) / len(labels)).astype(np.float32)
    counts = np.diff([*first, len(rows)])
    back = error[:, None] * net.mix
    owner = np.repeat(np.arange(len(texts)), counts)
    highest = pooled == features[owner, FILTERS:]
    share = highest / np.maximum(np.add.reduceat(highest.astype(np.float32), first), 1)[owner]
    each = (back[:, :FILTERS] / counts[:, None])[owner] + back[owner, FILTERS:] * share
    each *= top > 0
    filters = np.empty_like(net.filters)
    for place in range(WIDTH):
        byte = np.take_along_axis(rows, best * STRIDE + place, axis=1).astype(np.int64)
        at = byte * FILTERS + np.arange(FILTERS)
        filters[place] = np.bincount(at.ravel(), each.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return Network(filters, each.sum(axis=0), features.T @ error, error.sum(keepdims=True))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 0) -> Network:
    """A network trained by Adam on whole texts; without any text it gives 0.5."""
    random = np.random.default_rng(seed)
    net = Network(
        random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32),
    )
    if not texts:
        return net
    net = net._replace(mix=random.normal(0, 0.1, 2 * FILTERS).astype(np.float32))
    mean, square, step = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net], 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for x, g, m, s in zip(net, gradients(net, [texts[i] for i in chosen], labels[chosen]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                x -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 4000, seed: int = 0) -> Network:
    """Fit a network on at most ``rows`` labelled documents, chosen by the hash of their doc_id.

    ``labels`` holds doc_id and ``label`` (1 good, 0 bad). Null ids and labels are
    left out; an id that is labelled twice counts as good if one label says so.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    # The chosen ids are at most `rows`, whatever the size of either table.
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows))
    table = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label", F.xxhash64("doc_id", "text").alias("place")).toArrow()
    table = table.sort_by("place").slice(0, rows)
    return fit(texts_of(table["text"].combine_chunks()), table["label"].to_numpy().astype(np.float32), seed=seed)


def score_quality(documents: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability that the whole text is good.

    Only the text matters: equal texts have equal scores, and a null or empty
    text has the score of no bytes at all.
    """
    sent = Sent(documents.sparkSession, net)
    run = lambda column: [pa.array(score(sent.value, texts_of(column)).astype(np.float64))]
    return with_results(documents, run, "score double", text, BATCH_BYTES)
