"""Joins whose small side is broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that a lookup may have and still be broadcast, and what one of its rows takes at most:
# an id or a path, and some numbers.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 512


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Join a lookup table (at most one row per key) onto a large table.

    ``max_rows`` is an upper bound on the lookup's rows known from a cheap
    source (for per-file and per-vehicle lookups, the number of listed
    files). The lookup is broadcast only when that many rows of ``row_bytes``
    stay within ``BROADCAST_BYTES``. Otherwise both sides are shuffled; adaptive execution
    still turns the join into a broadcast when the lookup's measured size
    is small, and splits skewed partitions of the large side.
    """
    if max_rows is not None and max_rows * row_bytes <= BROADCAST_BYTES and how != "right":
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
