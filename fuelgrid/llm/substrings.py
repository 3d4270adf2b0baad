"""Removal of passages that occur more than once, by level-wise doubling.

A window of ``length`` words can only be repeated if shorter windows inside it
are. So short windows are tried first and those repeated are extended to twice
their length, level by level; what no other place shares drops out early. Below
the full length one window of each level is enough to stand for a full one: that
with the smallest hash inside it, which is the same one wherever the full window
occurs. On the first level that leaves about one row for every 14 words.

Equal texts, known by 96 bits of a digest, are taken once, with their number. Each level shuffles only hashes
and places. Places that repeat within a task's slice of texts are settled there,
so a passage that a third of all texts share brings one row a slice to its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.batches import slices, texts_of
from fuelgrid.llm.hashing import WordHashes, joined, run_hashes
from fuelgrid.llm.tables import free_name

PLACES = "key binary, hash long, check long, n int, span long"


def levels(length: int, shortest: int = 8) -> list[int]:
    """Window lengths from at least ``shortest`` words to ``length``, each at most twice the last."""
    found = [length]
    while found[0] >= 2 * shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def starts_in(spans: np.ndarray) -> np.ndarray:
    """The sorted starts of windows in spans that are packed as first * 2**32 + last."""
    first, last = spans >> 32, spans & 0xFFFFFFFF
    counts = last - first + 1
    return np.unique(np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))


def standing_for(words: np.ndarray, starts: np.ndarray, short: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``short`` windows that stand for the ``length`` windows at ``starts``, second hashes, and the spans of these.

    Only full windows have second hashes, others 0: what shorter ones let through by chance is found out later.
    """
    hashes = run_hashes(words, short)
    at = starts
    if short < length:
        at = starts + np.lib.stride_tricks.sliding_window_view(hashes, length - short + 1)[starts].argmin(axis=1)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(starts) != 1)]))
    ends = np.concatenate([new[1:], [len(starts)]]) - 1
    checks = run_hashes(joined(words, words), length)[at[new]] if short == length else np.zeros(len(new), np.uint64)
    return hashes[at[new]], checks, (starts[new] << 32) + starts[ends]


def settled(owners: np.ndarray, hashes: np.ndarray, checks: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owners, both hashes, counts and spans of a slice's places, with those that repeat earlier ones settled.

    Each hash's first place keeps it, with the count. The others count as repeated
    whatever other slices hold: they get a hash of their own, and those that follow
    one another in a text become one place.
    """
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    n = np.full(len(hashes), 2, np.int32)
    n[first] = np.minimum(counts, 2)
    own = joined(hashes, np.arange(1, len(hashes) + 1, dtype=np.uint64))
    own[first] = hashes[first]
    again = np.ones(len(hashes), bool)
    again[first] = False
    follows = again[1:] & again[:-1] & (owners[1:] == owners[:-1]) & ((spans[:-1] & 0xFFFFFFFF) + 1 == spans[1:] >> 32)
    new = np.flatnonzero(np.concatenate([[True], ~follows])[: len(hashes)])
    ends = np.concatenate([new[1:], [len(hashes)]])[: len(new)] - 1
    return owners[new], own[new], checks[new], n[new], (spans[new] >> 32 << 32) + (spans[ends] & 0xFFFFFFFF)


def repeated(texts: DataFrame, short: int, length: int) -> DataFrame:
    """key and spans of the ``length`` windows whose ``short`` windows occur at several places."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                owners, places = [np.empty(0, np.int64)], [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
                for i, text in enumerate(texts_of(part.column("text"))):
                    words = known.of(text.split())
                    if len(words) < length:
                        continue
                    starts = np.arange(len(words) - length + 1)
                    if "spans" in part.schema.names:
                        starts = starts_in(part.column("spans")[i].values.to_numpy())
                    places.append(standing_for(words, starts, short, length))
                    owners.append(np.full(len(places[-1][0]), i))
                owner, own, check, n, span = settled(*map(np.concatenate, (owners, *zip(*places, strict=True))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(own.view(np.int64)), pa.array(check.view(np.int64)), pa.array(n), pa.array(span)],
                    names=["key", "hash", "check", "n", "span"],
                )

    places = texts.mapInArrow(place, PLACES).withColumn("n", F.sum("n").over(Window.partitionBy("hash", "check")))
    return places.where("n > 1").groupBy("key").agg(F.collect_list("span").alias("spans"))


def remove_repeated(documents: DataFrame, length: int = 35, text: str = "text", layout: bool = False) -> DataFrame:
    """``documents`` without the words of passages that occur more than once.

    Words are runs of bytes other than ASCII white space, unchanged. A word goes
    if a window of ``length`` words over it also starts anywhere else, in the same
    text or another; repeated rows repeat all their windows. Windows are judged on
    the input as a whole, not on what is left of it.

    ``text`` becomes the kept words joined by one space; with ``layout``, a text
    that loses nothing stays as it is. ``n_words`` and ``n_removed`` count the
    text's words and those removed. Null and empty texts,
    and texts shorter than a window, lose nothing; a null becomes an empty text.
    """
    key = free_name(documents, "key")
    rows = documents.withColumn(text, F.coalesce(text, F.lit(""))).withColumn(key, F.substring(F.unhex(F.md5(text)), 1, 12))
    # No key is null; inner joins below would state that, and so shuffle the texts once more than outer ones.
    texts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.first(text).alias("text"), F.count(F.lit(1)).alias("copies"))
    found = None
    for short in levels(length):
        found = repeated(texts.join(found, "key") if found else texts, short, length)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, counts = [], []
                copies, spans = part.column("copies").to_pylist(), part.column("spans")
                for i, value in enumerate(texts_of(part.column("text"))):
                    words = value.split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    if len(words) >= length and copies[i] > 1:
                        gone[0] = 1
                    elif spans[i].is_valid:
                        packed = spans[i].values.to_numpy()
                        np.add.at(gone, packed >> 32, 1)
                        np.add.at(gone, (packed & 0xFFFFFFFF) + length, -1)
                    stays = np.cumsum(gone[:-1]) == 0
                    left = words if stays.all() else [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                    kept.append((value if layout and left is words else b" ".join(left)).decode())
                    counts.append((len(words), len(words) - len(left)))
                n_words, n_removed = np.array(counts, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(kept, pa.string()), pa.array(n_words), pa.array(n_removed)],
                    names=[key, text, "n_words", "n_removed"],
                )

    cleaned = texts.join(found, "key", "left").mapInArrow(clean, f"{key} binary, `{text}` string, n_words long, n_removed long")
    order = [name for name in documents.columns if name.lower() not in ("n_words", "n_removed")]
    return rows.drop(text, "n_words", "n_removed").join(cleaned, key).select(*order, "n_words", "n_removed")
