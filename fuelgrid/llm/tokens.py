"""Word-wise use of public subword tokenizers.

A tokenizer that drops white space never joins what stands on both sides of
it, so a text's tokens are those of its white-space separated words in order.
Words recur far more often than texts; each task keeps what it has encoded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for :class:`WordEncoder`; executors need no copy of the file."""
    settings = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(settings)
    for left, right in (("on", "to"), ("A.", "7b"), ("é", "'s")):
        parts = tokenizer.encode(left, add_special_tokens=False).ids + tokenizer.encode(right, add_special_tokens=False).ids
        if tokenizer.encode(f"{left} \n{right}", add_special_tokens=False).ids != parts:
            raise ValueError(f"{path} keeps white space, so its tokens can't be taken word by word")
    return spark.sparkContext.broadcast(settings)


class WordEncoder:
    """Token ids of words, each encoded once while it stays in the bounded cache.

    Half of the cache takes new words. When it is full, it becomes the older half, and the
    words that are asked for again move on from there, so frequent words stay.
    """

    def __init__(self, settings: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The newer half of the cache, holding the ids (int32, packed) of each of ``words``."""
        words = dict.fromkeys(words)
        new = [word for word in words if word not in self.known]
        if 2 * (len(self.known) + len(new)) > self.limit:
            self.known, self.older, new = {}, self.known, list(words)
        known, older = self.known, self.older
        known.update((word, older[word]) for word in new if word in older)
        missing = [word for word in new if word not in known]
        for start in range(0, len(missing), 10_000):
            part = missing[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            known.update((word, array("i", x.ids).tobytes()) for word, x in zip(part, found, strict=True))
        return known


class OncePerTask[T]:
    """What ``make`` returns, made when a task first needs it and dropped with the task.

    A worker runs tasks of many operators one after another, so what it kept would take
    memory from the next ones.
    """

    def __init__(self, make: Callable[[], T]):
        self.make, self.made = make, None

    def get(self) -> T:
        if self.made is None:
            self.made = self.make()
        return self.made
