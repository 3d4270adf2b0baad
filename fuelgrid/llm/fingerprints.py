"""Context-triggered piecewise hashing of texts.

A rolling hash over the last bytes ends a piece wherever its low bits are zero,
so an edit changes only the pieces that it touches. Each piece gives one letter
of the signature. The block size, a power of two, follows the text's length; a
fingerprint holds the signatures for it and for its double, so that texts of up
to about twice the length can be compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fuelgrid.llm.batches import slices, texts_of

#: Bytes that the rolling hash looks back on, and letters that a signature has at most.
WINDOW, LETTERS = 7, 64
ROLL = np.random.default_rng(11).integers(1 << 32, size=256, dtype=np.uint32)
ALPHABET = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)
#: Letters that two signatures must share in a row before their distance counts.
RUN = 4


def fingerprint(text: bytes) -> str:
    """``block size:signature:signature at the double block size``; "1::" for an empty text."""
    if not text:
        return "1::"
    rolled = ROLL[np.frombuffer(bytes(WINDOW - 1) + text, np.uint8)]
    hashed = np.zeros(len(text), np.uint32)
    for back in range(WINDOW):
        hashed += rolled[WINDOW - 1 - back : len(rolled) - back] << np.uint32(back)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    hashed ^= hashed >> np.uint32(12)
    block = 1 << max(0, (len(text) - 1) // LETTERS).bit_length()
    ends = np.flatnonzero(hashed & np.uint32(block - 1) == 0)
    wide = ends[hashed[ends] & np.uint32(2 * block - 1) == 0]
    return f"{block}:{signature(hashed, ends)}:{signature(hashed, wide)}"


def signature(hashed: np.ndarray, ends: np.ndarray) -> str:
    """A letter for each piece; what follows the last letter but one is one piece."""
    starts = np.concatenate([[0], ends[: LETTERS - 1] + 1])
    sums = np.add.reduceat(hashed, starts[starts < len(hashed)], dtype=np.uint32)
    return ALPHABET[(sums * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def common_letters(left: str, right: str) -> int:
    """Length of the longest common subsequence, a bit of an integer for each letter of ``left``."""
    places: dict[str, int] = {}
    for i, letter in enumerate(left):
        places[letter] = places.get(letter, 0) | 1 << i
    full = free = (1 << len(left)) - 1
    for letter in right:
        hit = free & places.get(letter, 0)
        free = (free + hit | free - hit) & full
    return len(left) - free.bit_count()


def alike(left: str, right: str) -> float:
    """1 less the edit distance (insertions and deletions) over the signatures' length.

    0 without a common run of letters, which chance alone rarely gives.
    """
    run = min(RUN, len(left), len(right))
    if not run or {left[i : i + run] for i in range(len(left) - run + 1)}.isdisjoint(
        right[i : i + run] for i in range(len(right) - run + 1)
    ):
        return 0.0
    return 2 * common_letters(left, right) / (len(left) + len(right))


def compare(left: str, right: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 1 if they are equal, 0 if their block sizes don't meet."""
    if left == right:
        return 1.0
    (size, *narrow), (other, *wide) = left.split(":"), right.split(":")
    mine, yours = ({int(x): s[0], 2 * int(x): s[1]} for x, s in ((size, narrow), (other, wide)))
    return max((alike(mine[x], yours[x]) for x in mine.keys() & yours.keys()), default=0.0)


@pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, 0 to 1."""
    return pd.Series([compare(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``df`` with each text column that ``columns`` names replaced by its fingerprint under the given name.

    Null texts count as empty. Equal texts have equal fingerprints, so repeated
    rows do too. Another column that has a fingerprint's name is replaced.
    """
    gone = {name.lower() for name in [*columns, *columns.values()]}
    kept = [field for field in df.schema.fields if field.name.lower() not in gone]
    names = [field.name for field in kept]
    longest = next(iter(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, longest):
                arrays = [part.column(name) for name in names]
                arrays += [pa.array(map(fingerprint, texts_of(part.column(text))), pa.string()) for text in columns]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, *columns.values()])

    return df.mapInArrow(run, StructType([*kept, *(StructField(name, StringType()) for name in columns.values())]))
