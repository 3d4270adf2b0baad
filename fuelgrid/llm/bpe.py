"""Subword encoding and decoding that reuses content-defined chunks.

A rolling hash over the last bytes cuts texts where their content says so, so
passages shared by several documents fall into the same chunks wherever they
stand. A worker encodes each chunk once. A cut may fall anywhere, also inside a
word, so every join of two chunks is encoded again from the last whole word
before it to the first whole word after it; the join holds when the new ids
begin and end with the ids that both chunks already have for those words. Else
the whole text is encoded in one piece.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fuelgrid.llm.batches import texts_of, with_results
from fuelgrid.llm.tokens import OncePerTask, WordEncoder, broadcast_tokenizer

#: Bytes that the rolling hash looks back on, and the mean length of a chunk.
WINDOW, CHUNK_BYTES = 8, 2048
#: Bytes of text that a task encodes at once.
BATCH_BYTES = 2 << 20
ROLL = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


def cut_points(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Positions after which to cut: those whose last ``WINDOW`` bytes hash to 0 modulo ``chunk_bytes``."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    rolled, hashed = ROLL[data], np.zeros(len(data) - WINDOW + 1, np.uint64)
    for back in range(WINDOW):
        hashed += rolled[WINDOW - 1 - back : len(data) - back] << np.uint64(back)
    return np.flatnonzero((hashed >> np.uint64(20)) % np.uint64(chunk_bytes) == 0) + WINDOW


class Chunk(NamedTuple):
    """A chunk's whole words are encoded; its ends belong to words that may go on beyond it."""

    head: bytes  # up to the first white space
    first: bytes  # the first whole word
    ids: bytes  # of all whole words, packed
    last: bytes  # the last whole word
    tail: bytes  # from the last white space


class ChunkEncoder:
    """Encodes texts by chunks, each of them once while it stays in the bounded cache."""

    def __init__(self, words: WordEncoder, limit: int = 6_000):
        self.words, self.limit = words, limit
        self.chunks: dict[bytes, Chunk | None] = {}

    def learn(self, pieces: list[bytes]) -> None:
        """Encode the chunks that aren't known; None stands for one with fewer than two white spaces."""
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.chunks]
        if len(self.chunks) + len(new) > self.limit:
            self.chunks.clear()
            new = list(dict.fromkeys(pieces))
        split = [(piece, (b"." + piece + b".").split()) for piece in new]
        known = self.words.learn(chain.from_iterable(words[1:-1] for _, words in split))
        for piece, words in split:
            inner = words[1:-1]
            self.chunks[piece] = inner and Chunk(
                words[0][1:], inner[0], b"".join(map(known.__getitem__, inner)), inner[-1], words[-1][:-1]
            ) or None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text."""
        cuts = [[0, *cut_points(np.frombuffer(text, np.uint8)).tolist(), len(text)] for text in texts]
        pieces = [[text[a:b] for a, b in pairwise(at)] for text, at in zip(texts, cuts, strict=True)]
        self.learn([piece for parts in pieces for piece in parts])
        plans = [self.joined(parts) for parts in pieces]
        seams = list(dict.fromkeys(seam for plan in plans for seam in plan[1]))
        tokenizer = self.words.tokenizer
        found = tokenizer.encode_batch_fast([b" ".join(seam).decode() for seam in seams], add_special_tokens=False)
        again = {seam: np.array(x.ids, np.int32).tobytes() for seam, x in zip(seams, found, strict=True)}
        known = self.words.learn(word for seam in seams for word in (seam[0], seam[2]))
        out = []
        for text, (bodies, joins) in zip(texts, plans, strict=True):
            parts = [bodies[0]]
            for body, seam in zip(bodies[1:], joins, strict=True):
                left, ids, right = known[seam[0]], again[seam], known[seam[2]]
                if not (ids.startswith(left) and ids.endswith(right) and len(ids) >= len(left) + len(right)):
                    whole = tokenizer.encode(text.decode(), add_special_tokens=False).ids
                    parts = [np.array(whole, np.int32).tobytes()]
                    break
                parts += [ids[len(left) : len(ids) - len(right)], body]
            out.append(b"".join(parts))
        return out

    def joined(self, pieces: list[bytes]) -> tuple[list[bytes], list[tuple[bytes, bytes, bytes]]]:
        """Ids between the joins, and for each join the last whole word, what lies between, the first whole word."""
        bodies, seams, last, between = [b""], [], b"", b""
        for piece in pieces:
            chunk = self.chunks[piece]
            if chunk is None:
                between += piece
                continue
            seams.append((last, between + chunk.head, chunk.first))
            bodies.append(chunk.ids)
            last, between = chunk.last, chunk.tail
        return [*bodies, b""], [*seams, (last, between, b"")]

    @cached_property
    def strings(self) -> pa.Array | None:
        """Each id's string, if decoding only puts spaces between them."""
        tokenizer = self.words.tokenizer
        if json.loads(tokenizer.to_str())["decoder"] is not None:
            return None
        return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokenizer's text of each list of ids, special tokens included."""
        if self.strings is None:
            return pa.array(self.words.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False))
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values)), " ")


def encode_and_decode(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``ids``, each whole text's token ids, and ``decoded``, the text that these give.

    Both are what the tokenizer itself returns without added special tokens,
    truncation or padding. Null and empty texts have no ids and decode to "".
    Every row is encoded for itself: repeated rows and ids don't matter.
    """
    settings = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    encoder = OncePerTask(lambda: ChunkEncoder(WordEncoder(settings.value, 250_000)))

    def run(column: pa.Array) -> list[pa.Array]:
        packed = encoder.get().encode(texts_of(column))
        offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        return [ids, encoder.get().decode(ids)]

    return with_results(documents, run, "ids array<int>, decoded string", text, BATCH_BYTES)
