"""Each text operator against a plain version, on small rows that include odd ones."""

from __future__ import annotations

import gzip
import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelgrid.llm import attention, bpe, decontamination, fingerprints, jaccard, licenses, likelihood, quality, substrings, token_counts, warc
from fuelgrid.llm.batches import with_results

# All texts here are made up for the tests.
WORDS = [f"w{i}" for i in range(400)]
RANDOM = np.random.default_rng(5)
LONG = " ".join(RANDOM.choice(WORDS, 300))
SHARED = " ".join(RANDOM.choice(WORDS, 45))
TEXTS = [
    None, "", "  \n\t ", "one", "One two three <|endoftext|>  four", "x" * 7000, LONG, LONG, LONG.replace("w1 ", "W1 "),
    LONG.replace(LONG[200:210], "changed"), f"{' '.join(RANDOM.choice(WORDS, 60))} {SHARED}", f"{SHARED} {' '.join(RANDOM.choice(WORDS, 80))}",
    "a b " * 60, "́́ é İI ΣαΣ 한국어 " * 40, "five words are in here", "five words are in here", "FIVE words are in here",
]
IDS = [*range(len(TEXTS) - 2), 3, None]


@pytest.fixture(scope="module")
def rows(spark):
    """Odd documents: null, repeated and empty values, and a column with the name of several results."""
    return spark.createDataFrame([(i, t, "x") for i, t in zip(IDS, TEXTS, strict=True)], "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def same(found, expected):
    assert Counter(map(repr, found)) == Counter(map(repr, expected))


def plain_words(text):
    return (text or "").encode().split()


def test_repeated_passages_go(rows):
    windows = Counter(tuple(w[i : i + 35]) for w in map(plain_words, TEXTS) for i in range(len(w) - 34))
    expected = []
    for doc_id, w in zip(IDS, map(plain_words, TEXTS), strict=True):
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((doc_id, b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone)))
    found = substrings.remove_repeated(rows)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    same([tuple(x) for x in found.collect()], expected)


def test_layout_stays_where_nothing_goes(spark):
    df = spark.createDataFrame([(1, "a\n b")], "doc_id long, text string")
    assert substrings.remove_repeated(df, layout=True).first().text == "a\n b"
    assert substrings.remove_repeated(df.where("doc_id < 0")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    # A made-up family of copies with more and more changes, so that some links exist only through others.
    base, more = LONG.split(), []
    for i in range(12):
        base = [f"new{i}_{j}" if RANDOM.random() < 0.012 else w for j, w in enumerate(base)]
        more.append((100 + i, " ".join(base), "x"))
    df = rows.union(spark.createDataFrame(more, rows.schema))
    data = [*zip(IDS, TEXTS, strict=True), *((i, t) for i, t, _ in more)]
    sets = []
    for _, text in data:
        w = plain_words((text or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(list)
    for g, (doc_id, _) in zip(group, data, strict=True):
        lowest[g] += [] if doc_id is None else [doc_id]
    expected = [(data[i][0], len(sets[i]), min(lowest[group[i]], default=None)) for i in range(len(data))]
    same([tuple(x) for x in jaccard.near_duplicates(df).collect()], expected)
    assert jaccard.near_duplicates(df.where("doc_id < 0")).count() == 0


def test_more_fragments_shuffle_no_more(spark, monkeypatch):
    """The counting step's volume follows the texts, however many fragments the n-grams are cut into."""
    random = np.random.default_rng(6)
    texts = [(" ".join(random.choice(WORDS, 400)),) for _ in range(100)]
    df = spark.createDataFrame(texts * 2, "text string").coalesce(2)
    volumes, found = [], []
    for size in (1 << 30, 1 << 12, 1 << 4):
        monkeypatch.setattr(jaccard, "FRAGMENT_BYTES", size)
        cuts = jaccard.cut_grams(df, "text", 5)
        volumes.append(cuts.selectExpr("sum(octet_length(grams) + octet_length(owners) + coalesce(octet_length(head), 0))").first()[0])
        found.append(sorted((x.set, x.n, x.grams) for x in jaccard.shared_grams(df, "text", 5, 0.8).collect()))
    assert volumes[0] == volumes[1] == volumes[2] and found[0] == found[1] == found[2] and len(found[0]) == 100


def test_benchmark_windows_are_found(spark, rows):
    items = [(1, " ".join(SHARED.split()[5:25])), (2, "Words, are"), (2, "Words, are"), (3, None), (4, "!!"), (5, "nowhere to be found"), (None, "five words")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), t or ""))
    expected = []
    for doc_id, text in zip(IDS, TEXTS, strict=True):
        w, hit, found = split(text), set(), set()
        for item, words in ((i, split(t)) for i, t in items):
            windows = {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} - {()}
            for size in {len(x) for x in windows}:
                for i in range(len(w) - size + 1):
                    if tuple(w[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found |= {str(item)} - {"None"}
        expected.append((doc_id, len(w), sorted(hit), sorted(found)))
    got = decontamination.find_contamination(rows, spark.createDataFrame(items, "item_id long, text string"))
    same([(x.doc_id, x.n_words, x.hit_words, x["items"]) for x in got.collect()], expected)


def test_columns_of_any_name_stay(spark):
    names = ["digest", "split", "words", "items", "key", "key_", "at", "own0"]
    df = spark.createDataFrame([(*names, SHARED), (*names, None)], [*names, "text"])
    benchmark = spark.createDataFrame([(1, SHARED)], "item_id long, text string")
    found = decontamination.find_contamination(df, benchmark)
    assert sorted(found.columns) == sorted([*names, "text", "n_words", "hit_words"])
    same([tuple(x) for x in found.select(*names[:3], *names[4:], "text", F.size("hit_words")).collect()], [(*names[:3], *names[4:], SHARED, 45), (*names[:3], *names[4:], None, 0)])
    same([tuple(x) for x in substrings.remove_repeated(df).select(*names, "n_words").collect()], [(*names, 45), (*names, 0)])


def test_second_hashes_tell_passages_apart(spark, monkeypatch):
    """With first hashes that are all equal, only passages that really occur twice go."""
    first = substrings.standing_for
    monkeypatch.setattr(substrings, "standing_for", lambda *x: (first(*x)[0] * np.uint64(0), *first(*x)[1:]))
    monkeypatch.setattr(substrings, "settled", lambda owners, hashes, checks, spans: (owners, hashes, checks, np.ones(len(owners), np.int32), spans))
    texts = [f"{SHARED} x", f"y {SHARED}", LONG]
    found = substrings.remove_repeated(spark.createDataFrame([(x,) for x in texts], "text string"))
    assert sorted(x.n_removed for x in found.collect()) == [0, 45, 45]


def test_tokens_equal_the_tokenizers_own(rows, tokenizer_path):
    own = Tokenizer.from_file(tokenizer_path)
    expected = [own.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    found = bpe.encode_and_decode(rows, tokenizer_path).collect()
    same([(x.doc_id, x.ids, x.decoded) for x in found], [(i, x, own.decode(x, skip_special_tokens=False)) for i, x in zip(IDS, expected, strict=True)])
    same([(x.doc_id, x.n_tokens) for x in token_counts.count_tokens(rows, tokenizer_path, frequent=50).collect()], [(i, len(x)) for i, x in zip(IDS, expected, strict=True)])


def test_frequent_words_stay_in_a_full_cache(tokenizer_path):
    words = bpe.WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), limit=40)
    own, encoded = words.tokenizer, []

    class Noting:
        def encode_batch_fast(self, texts, **settings):
            encoded.extend(texts)
            return own.encode_batch_fast(texts, **settings)

    words.tokenizer = Noting()
    for turn in range(20):
        new = [b"new%d" % i for i in range(10 * turn, 10 * turn + 10)]
        found = words.learn([b"often", *new])
        assert all(found[x] == np.array(own.encode(x.decode(), add_special_tokens=False).ids, np.int32).tobytes() for x in [b"often", *new])
        assert len(words.known) + len(words.older) <= 40
    assert encoded.count("often") == 1


def test_workers_get_little_text_at_once(spark):
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = with_results(texts, lambda column: [pa.array([column.nbytes] * len(column))], "n long", limit=1 << 40)
    assert sizes.agg(F.max("n")).first()[0] < 8 << 20


def test_disagreeing_joins_are_encoded_whole(tokenizer_path):
    encoder = bpe.ChunkEncoder(bpe.WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8")))
    text = (LONG * 20).encode()
    right = encoder.encode([text])
    for piece, chunk in encoder.chunks.items():  # deliberately wrong words at the chunks' ends
        encoder.chunks[piece] = chunk and chunk._replace(first=b"wrong", last=b"words")
    own = encoder.words.tokenizer.encode(text.decode(), add_special_tokens=False).ids
    assert np.frombuffer(right[0], np.int32).tolist() == own


def test_fingerprints():
    text = LONG.encode() * 5
    edited = text[: len(text) // 2] + " ".join(RANDOM.choice(WORDS, 800)).encode()
    other = " ".join(RANDOM.choice(WORDS, 1500)).encode()
    of = fingerprints.fingerprint
    assert of(text) == of(bytes(text)) and of(b"") == "1::"
    assert fingerprints.compare(of(text), of(text)) == 1
    assert fingerprints.compare(of(text), of(edited)) > 0.35 > 0.1 > fingerprints.compare(of(text), of(other))
    assert fingerprints.compare(of(b""), of(text)) == 0
    assert fingerprints.common_letters("abcbdab", "bdcaba") == 4


def test_licence_templates(spark):
    find = lambda text: licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert find("Released under the terms of the MIT License.").matched == ["mit"]
    assert find("Released under the MIT Licence.").matched == []
    gpl = find("// under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3")
    assert (gpl.matched, gpl.named, gpl.places) == (["gpl-3.0"], ["gpl"], [6])
    second = "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License"
    assert find(second).matched == find(second.replace("version", "either version")).matched == ["gpl-2.0"]
    assert find("This is free and unencumbered software released into the public domain. Except that you may not sell it.").matched == []
    assert (find(None).n_words, find("").score) == (0, 0.0)
    gap = licenses.Automaton("a <<var;n=2>> b <<beginOptional>>c<<beginOptional>>d<<endOptional>><<endOptional>> e")
    accepts = lambda text: gap.found_in(text.encode().split())
    assert all(map(accepts, ["a b e", "x a 1 2 b c e", "a 1 b c d e"])) and not any(map(accepts, ["a 1 2 3 b e", "a b d e", "a b"]))


def test_whole_licences_are_checked():
    # Licence texts with made-up holders.
    automata = [(label, licenses.Automaton(markup)) for label, markup in licenses.TEMPLATES]
    labels = lambda text: licenses.scan(text.encode(), {}, automata)[3]
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        {}
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    assert labels(mit.format("")) == labels(mit.format("").replace("NONINF", "NON-INF")) == {"mit"}
    assert labels(mit.format("The Software shall be used for Good, not Evil.")) == set()
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        {}
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE."""
    assert labels(isc.format("")) == {"isc"} and labels(isc.format("Not for sale.")) == set()
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.
        {}
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
        WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
        THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    third = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    fourth = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by Example Inc. "
    assert all(labels(bsd.format(x)) == {"bsd"} for x in ("", third, third.replace("3. ", "* "), fourth + third.replace("3", "4")))
    assert labels(bsd.format("3. Not for use in aircraft.")) == set()


def test_quality_of_unseen_texts():
    good = [" ".join(RANDOM.choice(WORDS, 80)) for _ in range(300)]
    texts = [t.encode() if i % 3 else (t[:200] + t[200:].upper() + "!!").encode() for i, t in enumerate(good)]
    labels = np.array([i % 3 > 0 for i in range(300)], np.float32)
    net = quality.fit(texts[:200], labels[:200], epochs=8)
    assert ((quality.score(net, texts[200:]) >= 0.5) == labels[200:]).mean() > 0.95
    assert np.allclose(quality.score(net, texts[:5]), [quality.score(net, [x])[0] for x in texts[:5]])
    assert 0 <= quality.score(net, [b""])[0] <= 1 and quality.score(quality.fit([], labels[:0]), [b"x"])[0] == 0.5


def test_attention_learns_and_scores_each_symbol_once():
    texts = [np.tile(np.arange(7, dtype=np.uint8), n) for n in (0, 1, 5, 30)] * 20
    inputs, targets, counted, owner = attention.windows(texts)
    assert np.bincount(owner, counted.sum(axis=1)).tolist() == [len(x) + 1 for x in texts]
    new = attention.new_model(np.ones(8))
    trained = attention.train(new, texts, steps=150)
    assert attention.score(trained, texts[3:4])[0] > attention.score(new, texts[3:4])[0] / 4
    assert math.isclose(attention.score(trained, texts)[2], attention.score(trained, texts[2:3])[0], rel_tol=1e-4)


def test_word_likelihood(rows, tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "byte_bpe_50k.tiktoken")
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    seen = Counter(x for i, t in zip(IDS, TEXTS, strict=True) if i is not None and i > 5 for x in tokens(t))
    norm = math.log10(sum(seen.values()) + len(seen) + 1)
    found = likelihood.score_texts(rows, likelihood.learn(rows.where("doc_id > 5"), path, rounds=1)).collect()
    expected = [(i, len(tokens(t)), sum(seen[x] > 0 for x in tokens(t)), round(sum(math.log10(seen[x] + 1) - norm for x in tokens(t)), 5)) for i, t in zip(IDS, TEXTS, strict=True)]
    same([(x.doc_id, x.n_tokens, x.n_known, round(x.base_score, 5)) for x in found], expected)
    assert all(x.score < 0 for x in found)


def test_order_of_rare_subwords_counts(spark, tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "byte_bpe_50k.tiktoken")
    names = [a + b for a in "bcdfghkl" for b in "abcdefghijklmnopqrst"]
    pairs = [*zip(names[::2], names[1::2], strict=True)]
    texts = [(" ".join(" ".join(pairs[i]) for i in RANDOM.integers(0, len(pairs), 20)),) for _ in range(400)]
    language = likelihood.learn(spark.createDataFrame(texts, "text string").coalesce(2), path)
    rows = [(i, turned, " ".join(pair[::-1] if turned else pair)) for i, pair in enumerate(pairs) for turned in (0, 1)]
    found = {(x.i, x.turned): x.score for x in likelihood.score_texts(spark.createDataFrame(rows, "i int, turned int, text string"), language).collect()}
    assert all(found[i, 0] > found[i, 1] + 0.1 for i in range(len(pairs)))


def test_every_text_is_learned_from(spark, tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "byte_bpe_50k.tiktoken")
    names = [a + b for a in "bcdfghkl" for b in "abcdefghijklmnopqrst"]
    texts = [names[i : i + 20] for i in range(0, 160, 20)]
    rows = [(i, turned, " ".join(words[::-1] if turned else words)) for i, words in enumerate(texts) for turned in (0, 1)]
    df = spark.createDataFrame(rows, "i int, turned int, text string").coalesce(1)
    found = {(x.i, x.turned): x.score for x in likelihood.score_texts(df, likelihood.learn(df.where("turned = 0"), path)).collect()}
    assert all(found[i, 0] > found[i, 1] + 5 for i in range(len(texts)))
    without = likelihood.learn(df.where("i < 0"), path)
    symbols = 1 + likelihood.subword_encoding(without.ranks).n_vocab
    end = likelihood.score_texts(spark.createDataFrame([("",)], "text string"), without).first()
    assert math.isclose(end.score, -math.log10(symbols), rel_tol=1e-4)


def test_archives_of_both_versions(spark, tmp_path):
    def arc(version, fields, more, records):
        about = f"{version} 0 made-up\nURL {fields}\n".encode()
        parts = [b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain%s %d\n%s\n" % (more, len(about), about)]
        return b"".join([*parts, *(b"%s 192.0.2.1 %s text/html%s %d\n%s\n" % (url, date, more, len(body), body) for url, date, body in records)])

    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    one = arc(1, "IP-address Archive-date Content-type Archive-length", b"", [(b"http://a/", b"199912312359", http + b"same\n\nbody"), (b"http://b/", b"bad", http)])
    two = arc(2, "IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", b" 200 - - 0 a.arc", [(b"http://c/", b"20010203040506", http + b"same\n\nbody"), (b"dns:c", b"2001", b"c. IN A")])
    files = spark.createDataFrame([("one", bytearray(one)), ("two", bytearray(gzip.compress(two))), ("none", bytearray())], "path string, content binary")
    warc.write_warcs(warc.read_arcs(files), f"{tmp_path}/out", order="url")
    found = {x.url: x for x in warc.read_warcs(spark, f"{tmp_path}/out").collect() if x.url}
    assert {url: x.type for url, x in found.items()} == {"http://a/": "revisit", "http://b/": "response", "http://c/": "response", "dns:c": "resource"}
    assert found["http://a/"].refers_to == found["http://c/"].record_id and found["http://a/"].digest == found["http://c/"].digest
    assert bytes(found["http://c/"].payload) == b"same\n\nbody" and all(x.intact for x in found.values())
    assert [found[x].date for x in ("http://a/", "http://b/")] == ["1999-12-31T23:59:00Z", "2000-01-01T00:00:00Z"]
    assert warc.read_arcs(files.where(F.lit(False))).count() == 0
