"""Log probabilities of texts: a smoothed word model and a causal attention model.

Both learn from all training documents. The subwords' counts follow from the
words'. The attention model runs over all subwords of the vocabulary, each a
symbol, and the text's end. It is trained side by side: each task trains its own
copy on all its documents, and the copies are averaged.

Scoring takes one pass. The counts of frequent words are sent to the tasks; only
the rarer words of a text are shuffled to theirs.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm import attention
from fuelgrid.llm.batches import slices, texts_of
from fuelgrid.llm.hashing import LOWER
from fuelgrid.llm.tables import Sent, saved

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task counts before it hands on the counts; words whose counts are sent to all tasks.
HELD, FREQUENT = 500_000, 150_000


def subword_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file of base64 tokens and their ranks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


class Words(dict):
    """Numbers of words, looked up far faster than encoded; emptied between batches once ``limit`` words are in it.

    By number: the word, its symbols (a subword's id and 1, as 0 is the end), and its count in training if it is frequent there.
    """

    def __init__(self, ranks: str, frequent: dict[bytes, int] | None = None, limit: int = 300_000):
        self.encoding, self.frequent, self.limit = subword_encoding(ranks), frequent or {}, limit
        self.names, self.symbols, self.counts = [], [], []

    def __missing__(self, word: bytes) -> int:
        ids = self.encoding.encode_ordinary(" " + word.decode())
        self.names.append(word)
        self.symbols.append((np.array(ids, np.int32) + 1).tobytes())
        self.counts.append(self.frequent.get(word, 0))
        number = self[word] = len(self)
        return number

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of ``texts``, and how many each text has."""
        if len(self) >= self.limit:
            for held in (self, self.names, self.symbols, self.counts):
                held.clear()
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in (text.translate(LOWER).split() for text in texts)]
        return np.concatenate([np.empty(0, np.int64), *numbers]), np.array([len(x) for x in numbers], np.int64)

    def symbols_of(self, numbers: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Each text's symbols."""
        sizes = np.array([len(x) // 4 for x in self.symbols], np.int64)
        starts, taken = np.cumsum(sizes) - sizes, sizes[numbers]
        ends = np.append(0, np.cumsum(taken))
        places = np.repeat(starts[numbers] - ends[:-1], taken)
        places += np.arange(len(places))
        flat = np.frombuffer(b"".join(self.symbols), np.int32)[places]
        return np.split(flat, ends[np.cumsum(lengths)[:-1]])


class Language(NamedTuple):
    """What scoring needs, and the table of all training words with their counts."""

    ranks: str
    model: attention.Model
    words: DataFrame
    train_tokens: int
    vocabulary: int
    ends: int


def count_words(documents: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n``, the number of times that the documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

        for batch in batches:
            for part in slices(batch, text):
                for value in texts_of(part.column(text)):
                    seen.update(value.translate(LOWER).split())
                if len(seen) > HELD:
                    yield packed()
                    seen.clear()
        yield packed()

    return documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn(documents: DataFrame, vocabulary_path: str, text: str = "text", rounds: int = 2) -> Language:
    """Learn from all ``documents``; the attention model passes over them ``rounds`` times.

    Null and empty texts count as an end alone. Without documents all symbols are equally likely.
    """
    spark, ranks = documents.sparkSession, Path(vocabulary_path).read_text(encoding="ascii")
    words = saved(count_words(documents, text), "words")
    ends = documents.count()
    total = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    sent = spark.sparkContext.broadcast(ranks)

    def subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = subword_encoding(sent.value)
        counts = np.zeros(encoding.n_vocab, np.int64)
        for batch in batches:
            for word, n in zip(texts_of(batch.column("word")), batch.column("n").to_pylist(), strict=True):
                for i in encoding.encode_ordinary(" " + word.decode()):
                    counts[i] += n
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "n": pa.array(counts[ids])})

    # At most one row for each subword of the vocabulary.
    found = words.mapInArrow(subwords, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(1 + subword_encoding(ranks).n_vocab)
    counts[attention.END] += ends
    counts[1 + found["id"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)

    model = attention.new_model(counts)
    numbers = [f"x{i}" for i in range(attention.WIDTH)]
    for turn in range(rounds):
        start = Sent(spark, (ranks, model))

        def fit(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            ranks, model = start.value
            old, known, weight = np.concatenate(model.weights), Words(ranks), 0
            for batch in batches:
                for part in slices(batch, text):
                    texts = known.symbols_of(*known.of(texts_of(part.column(text))))
                    model = attention.train(model, texts, steps=100, rate=0.02 / (1 + turn))
                    weight += sum(map(len, texts)) + len(texts)
            new = np.concatenate(model.weights)
            at = np.flatnonzero((new != old).any(axis=1))
            sums = dict(zip(numbers, new[at].T.astype(np.float64) * weight, strict=True))
            yield pa.RecordBatch.from_pydict({"at": pa.array(at), "weight": pa.array(np.full(len(at), float(weight)))} | sums)

        # One row at most for each row of the model's weights: the mean of the copies that changed it.
        changed = documents.select(text).mapInArrow(fit, ", ".join(["at long", *(f"{x} double" for x in ["weight", *numbers])]))
        sums = changed.groupBy("at").agg(*(F.sum(x).alias(x) for x in ["weight", *numbers])).toPandas()
        rows = np.concatenate(model.weights)
        rows[sums["at"].to_numpy(np.int64)] = sums[numbers].to_numpy(float) / sums[["weight"]].to_numpy(float)
        model = model._replace(weights=attention.Weights(*np.split(rows, np.cumsum([len(x) for x in model.weights])[:-1])))
    return Language(ranks, model, words, (total[0] or 0) + ends, total[1] + (ends > 0), ends)


def score_texts(documents: DataFrame, language: Language, text: str = "text") -> DataFrame:
    """The columns of ``documents`` but the text, with what the language makes of each whole text.

    * ``n_tokens``: its words and one end; ``n_known``: those that training has seen;
    * ``base_score``: sum of log10((c + 1) / (N + V + 1)), with a token's count c among the N training tokens, V distinct ones;
    * ``score``: the attention model's log10 probability.

    Null texts are empty ones, which consist of the end. Repeated rows are scored each.
    """
    spark = documents.sparkSession
    frequent = {bytes(x.word): x.n for x in language.words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()}
    sent = Sent(spark, (frequent, language._replace(words=None)))
    added = ("n_tokens", "n_known", "base_score", "score")
    kept = [name for name in documents.columns if name != text and name.lower() not in added]
    rows = documents.select(F.struct(*kept).alias("own"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, language = sent.value
        known = Words(language.ranks, frequent)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                numbers, lengths = known.of(texts_of(part.column("text")))
                n, owner = part.num_rows, np.repeat(np.arange(part.num_rows), lengths)
                counts = np.array(known.counts, np.int64)[numbers]
                total = lambda values, owner=owner, n=n: np.bincount(owner, values, n)
                scores = attention.score(language.model, known.symbols_of(numbers, lengths)) / math.log(10)
                heads = [
                    part.column("own"),
                    pa.array(lengths + 1),
                    pa.array(total(counts > 0).astype(np.int64) + (language.ends > 0)),
                    pa.array(total(np.log10(counts + 1.0)) + math.log10(language.ends + 1)),
                    pa.array(scores),
                ]
                # A row for each text, then one for each of its rarer words.
                pairs, times = np.unique((owner * len(known) + numbers)[counts == 0], return_counts=True)
                rare_of, rare = np.divmod(pairs, max(1, len(known)))
                ids = first + np.append(np.arange(n), rare_of)
                words = [b" %d" % i for i in ids[:n]]  # with a space: no word, and no two rows' the same
                words += map(known.names.__getitem__, rare.tolist())
                take = pa.array(np.arange(len(ids)), mask=np.arange(len(ids)) >= n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(words, pa.binary()), pa.array(np.append(np.zeros(n, np.int64), times)), *(x.take(take) for x in heads)],
                    names=["row", "word", "times", "own", *added],
                )
                first += n

    own = rows.schema["own"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row long, word binary, times long, own {own}, n_tokens long, n_known long, base_score double, score double")
    found = found.join(language.words, "word", "left").groupBy("row").agg(
        F.first("own", ignorenulls=True).alias("own"),
        F.max("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("base_score") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))).alias("base_score"),
        F.max("score").alias("score"),
    )
    norm = math.log10(language.train_tokens + language.vocabulary + 1)
    return found.select("own.*", "n_tokens", "n_known", (F.col("base_score") - F.col("n_tokens") * norm).alias("base_score"), "score")
