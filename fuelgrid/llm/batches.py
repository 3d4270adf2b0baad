"""Applying array functions to a text column, a bounded slice at a time.

Every Python operator of this package goes through :func:`with_results`: it
keeps the input's columns, adds the operator's own, and never holds more than
one slice of texts, however many rows Spark puts into an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes of a slice; a single longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: Bytes that Spark hands to a Python function at once; it holds them beside its heap, and so does the worker.
ARROW_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` that hold about ``limit`` bytes of ``column``."""
    if batch.num_rows:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]):
            yield batch.slice(start, end - start)


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; a null is an empty text."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def with_results(
    df: DataFrame, function: Callable[[pa.Array], list[pa.Array]], results: str, column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns ``results`` (DDL) that ``function`` makes of ``column``, about ``limit`` bytes at a time.

    A column of ``df`` that has the name of a result is replaced by it.
    """
    added = StructType.fromDDL(results)
    taken = {name.lower() for name in added.names}
    kept = [field for field in df.schema.fields if field.name.lower() not in taken]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                arrays = [part.column(name) for name in names] + function(part.column(column))
                yield pa.RecordBatch.from_arrays(arrays, names=names + added.names)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    return df.mapInArrow(run, StructType(kept + added.fields))
