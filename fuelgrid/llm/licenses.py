r"""Licence notices found by template markup.

A template is a notice's wording with two kinds of marked regions:

* ``<<beginOptional>>...<<endOptional>>`` may be left out, regions inside it too;
* ``<<var;n=5>>`` stands for up to that many words of any kind.

All other words are mandatory. A template is compiled to an automaton over
words. A text has the licence if the automaton accepts a stretch of it, so its
mandatory wording must stand there word for word.

Words are runs of ASCII letters, digits and characters beyond ASCII; A to Z
count as a to z. Punctuation, line breaks and comment signs never matter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from fuelgrid.llm.batches import texts_of, with_results

#: White space for each byte that is no part of a word, lower case for A to Z.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence texts and notices: label and wording.
TEMPLATES = (
    ("apache-2.0", "under the Apache License, Version 2.0"),
    ("apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this <<var;n=3>> except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<var;n=1>> Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. <<var;n=1>> Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.
        <<beginOptional>><<var;n=1>> All advertising materials mentioning features or use of this software must display
        the following acknowledgement: This product includes software developed by <<var;n=20>><<endOptional>>
        <<beginOptional>><<var;n=1>> Neither the name of <<var;n=20>> nor the names of <<var;n=5>> contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.<<endOptional>>
        <<beginOptional>><<var;n=1>> The name of <<var;n=20>> may not be used to endorse or promote products derived from
        this software without specific prior written permission.<<endOptional>>
        THIS SOFTWARE IS PROVIDED BY <<var;n=20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
        TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
        <<var;n=20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
        (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""),
    ("cc-by-4.0", "under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY 4.0"),
    ("cc-by-nc-4.0", "under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-SA 4.0"),
    ("gpl-2.0", """
        under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation<<beginOptional>>; either<<endOptional>><<endOptional>>
        version 2"""),
    ("gpl-3.0", """
        under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation<<beginOptional>>, either<<endOptional>><<endOptional>>
        version 3"""),
    ("isc", """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;n=20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;n=20>> BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("mit", "under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;n=5>> (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND <<beginOptional>>NON-INFRINGEMENT<<endOptional>> <<beginOptional>>NONINFRINGEMENT<<endOptional>>. IN NO EVENT
        SHALL <<var;n=20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE."""),
    ("mpl-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("unlicense", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the public domain. We make
        this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend
        this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software
        under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
        OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE."""),
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Automaton:
    """Accepts the word sequences that a template allows."""

    def __init__(self, markup: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.gaps: dict[int, int] = {}
        self.skips: dict[int, set[int]] = {}
        mandatory, opened = [], []
        for plain, mark in re.findall(r"([^<]+|<(?!<))|<<(.*?)>>", markup, re.S):
            if mark == "beginOptional":
                opened.append(len(self.steps) - 1)
            elif mark == "endOptional":
                self.skips.setdefault(opened.pop(), set()).add(len(self.steps) - 1)
            elif mark:
                first, length = len(self.steps) - 1, int(mark.partition("n=")[2])
                self.steps += [{} for _ in range(length)]
                for state in range(first, first + length):
                    self.gaps[state] = state + 1
                    self.skips.setdefault(state, set()).add(first + length)
            for word in words_of(plain.encode()):
                self.steps[-1][word] = len(self.steps)
                self.steps.append({})
                mandatory += [] if opened else [word]
        if opened or not mandatory:
            raise ValueError("a template needs mandatory words, and an end for each optional region")
        self.rarest = max(mandatory, key=len)

    def closed(self, states: set[int]) -> set[int]:
        """The states and all that follow without a word."""
        todo = list(states)
        while todo:
            new = self.skips.get(todo.pop(), set()) - states
            states |= new
            todo += new
        return states

    @cached_property
    def start(self) -> set[int]:
        return self.closed({0})

    def accepts_at(self, words: list[bytes], at: int) -> bool:
        """Whether the template's wording starts with word ``at``."""
        states, last = self.start, len(self.steps) - 1
        for word in words[at:]:
            following = {self.steps[s][word] for s in states if word in self.steps[s]}
            following |= {self.gaps[s] for s in states if s in self.gaps}
            if not following:
                return False
            states = self.closed(following)
            if last in states:
                return True
        return False

    def found_in(self, words: list[bytes]) -> bool:
        opening = {word for state in self.start for word in self.steps[state]}
        free = not self.start.isdisjoint(self.gaps)
        return any((free or word in opening) and self.accepts_at(words, at) for at, word in enumerate(words))


def scan(text: bytes, phrases: Mapping[tuple[bytes, ...], str], templates: list[tuple[str, Automaton]]) -> tuple:
    """Number of words, phrase places, labels by phrases, and labels by templates."""
    plain = text.translate(WORD_BYTES)
    words, places, named = plain.split(), [], set()
    for phrase, label in phrases.items():
        if phrase[-1] in plain and (first := phrase[0]) in plain:
            size, target = len(phrase), list(phrase)
            if starts := [i for i, word in enumerate(words) if word == first and words[i : i + size] == target]:
                places += starts
                named.add(label)
    return len(words), places, named, {label for label, x in templates if x.rarest in plain and x.found_in(words)}


def scan_licenses(documents: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, templates=TEMPLATES) -> DataFrame:
    """``documents`` with what each whole text says about its licence.

    * ``n_words``; ``places``, the sorted word indexes (from 0) where a phrase starts;
    * ``named``, the sorted labels of those phrases; ``matched``, those of the accepted templates;
    * ``score``: 1 with an accepted template, 0.5 with phrases only, else 0.

    Null and empty texts have no words, places or labels. Rows don't affect each other.
    """
    wanted = {tuple(words_of(phrase.encode())): label for phrase, label in phrases.items()}
    automata = [(label, Automaton(markup)) for label, markup in templates]

    def run(column: pa.Array) -> list[pa.Array]:
        found = [scan(value, wanted, automata) for value in texts_of(column)]
        return [
            pa.array([x[0] for x in found], pa.int64()),
            pa.array([sorted(x[1]) for x in found], pa.list_(pa.int64())),
            pa.array([sorted(x[2]) for x in found], pa.list_(pa.string())),
            pa.array([sorted(x[3]) for x in found], pa.list_(pa.string())),
            pa.array([1.0 if x[3] else 0.5 if x[2] else 0.0 for x in found], pa.float64()),
        ]

    return with_results(
        documents, run, "n_words long, places array<long>, named array<string>, matched array<string>, score double", text
    )
