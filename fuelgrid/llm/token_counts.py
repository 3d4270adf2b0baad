"""Token counts by a two-tier lookup on the map side.

The corpus' frequent words and their token counts go to every worker as one
compact table of bounded size. Other words are encoded by the worker that meets
them and cached there. No word is ever shuffled: only each task's short list of
its most frequent words is, to fill the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.batches import slices, texts_of, with_results
from fuelgrid.llm.tokens import OncePerTask, WordEncoder, broadcast_tokenizer


def frequent_words(documents: DataFrame, text: str = "text", size: int = 65_536, per_task: int = 8_192) -> list[bytes]:
    """The ``size`` words with the highest counts in the tasks' lists of ``per_task`` words.

    Only speed depends on the choice: a word left out is encoded where it occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch, text):
                for value in texts_of(part.column(text)):
                    seen.update(value.split())
                if len(seen) > 16 * per_task:
                    seen = Counter(dict(seen.most_common(4 * per_task)))
        words, counts = zip(*seen.most_common(per_task), strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], names=["word", "n"])

    found = documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in found.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text", frequent: int = 65_536) -> DataFrame:
    """``documents`` with ``n_tokens``, the number of tokens of each whole text.

    The count is the tokenizer's own without added special tokens, truncation or
    padding; special tokens written out in a text count as the tokenizer takes
    them. Null and empty texts have 0 tokens. Rows are neither joined nor
    reordered, so repeated rows each get their count.
    """
    spark = documents.sparkSession
    settings = broadcast_tokenizer(spark, tokenizer_path)
    words = frequent_words(documents, text, frequent)
    ids = WordEncoder(settings.value).learn(words) if words else {}
    table = spark.sparkContext.broadcast({word: len(ids[word]) // 4 for word in words})
    encoder = OncePerTask(lambda: WordEncoder(settings.value))

    def count(column: pa.Array) -> list[pa.Array]:
        common, split = table.value, [value.split() for value in texts_of(column)]
        rare = [[word for word in words if word not in common] for words in split]
        known = encoder.get().learn(chain.from_iterable(rare))
        counts = [
            sum(map(common.get, words, repeat(0))) + sum([len(known[word]) for word in missed]) // 4
            for words, missed in zip(split, rare, strict=True)
        ]
        return [pa.array(counts, pa.int64())]

    return with_results(documents, count, "n_tokens long", text)
