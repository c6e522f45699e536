"""License notices found by matching templates with optional and replaceable wording.

A template is plain wording with two kinds of markup:

* ``[[ ... ]]``  wording that may be missing; it nests
* ``{{n}}``      up to n words of any kind, such as a name or a year

All templates are compiled into one automaton over words.  Its mandatory wording must
occur word for word; case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording that names a license or a reservation by itself.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met [[1]] redistributions of source code must retain the above copyright notice "
    "this list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the "
    "above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution ")
BSD_ADVERTISING = (
    "[[3]] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by {{20}} ")
BSD_NAMES = (
    "[[3]] [[4]] neither the name of {{12}} nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission ")
BSD_END = (
    "this software is provided by {{12}} as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "{{12}} be liable for any direct indirect incidental special exemplary or consequential damages including but "
    "not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence "
    "or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")
GNU = "[[licensed]] under the [[terms of the]] "
CREATIVE = "[[licensed]] under [[the terms of]] [[a]] [[the]] "
#: Notices as the licenses publish them, and license texts, by label; several if the wording varies.
TEMPLATES = {
    "apache-2.0": ("[[licensed]] under the [[terms of the]] apache license [[version]] 2 0",
                   "[[licensed]] under the [[terms of the]] apache 2 0 license"),
    "mit": "[[licensed]] [[released]] under the [[terms of the]] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this "
                "software and associated documentation files [[the software]] to deal in the software "
                "without restriction including without limitation the rights to use copy modify merge publish "
                "distribute sublicense and or sell copies of the software and to permit persons to whom the "
                "software is furnished to do so subject to the following conditions the above copyright notice "
                "and this permission notice [[including the next paragraph]] shall be included in all copies or "
                "substantial portions of the software the software is provided as is without warranty of any kind "
                "express or implied including but not limited to the warranties of merchantability fitness for a "
                "particular purpose and noninfringement in no event shall {{12}} be liable for any claim damages "
                "or other liability whether in an action of contract tort or otherwise arising from out of or in "
                "connection with the software or the use or other dealings in the software",
    "bsd-2-clause": BSD_START + BSD_END,
    "bsd-3-clause": BSD_START + BSD_NAMES + BSD_END,
    "bsd-4-clause": BSD_START + BSD_ADVERTISING + BSD_NAMES + BSD_END,
    "isc": "permission to use copy modify and [[or]] distribute this software for any purpose with or without "
           "fee is hereby granted provided that the above copyright notice and this permission notice appear in all "
           "copies the software is provided as is and {{12}} disclaims all warranties with regard to this software "
           "including all implied warranties of merchantability and fitness in no event shall {{12}} be liable for "
           "any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use "
           "data or profits whether in an action of contract negligence or other tortious action arising out of or in "
           "connection with the use or performance of this software",
    "gpl-3.0": (GNU + "gnu general public license [[gpl]] [[as published by {{6}}]] [[either]] version 3",
                GNU + "[[gnu]] gpl [[version]] 3", GNU + "[[gnu]] gpl v3", GNU + "[[gnu]] gplv3",
                "[[licensed]] under [[the terms of]] version 3 of the gnu general public license"),
    "gpl-2.0": (GNU + "gnu general public license [[gpl]] [[as published by {{6}}]] [[either]] version 2",
                GNU + "[[gnu]] gpl [[version]] 2", GNU + "[[gnu]] gpl v2", GNU + "[[gnu]] gplv2",
                "[[licensed]] under [[the terms of]] version 2 of the gnu general public license"),
    "cc-by-4.0": (CREATIVE + "creative commons attribution [[cc by]] [[license]] [[version]] 4 0",
                  CREATIVE + "[[creative commons]] cc by [[license]] [[version]] 4 0"),
    "cc-by-nc-4.0": (CREATIVE + "creative commons attribution noncommercial [[cc by nc]] [[license]] [[version]] 4 0",
                     CREATIVE + "creative commons attribution non commercial [[cc by nc]] [[license]] [[version]] 4 0",
                     CREATIVE + "[[creative commons]] cc by nc [[license]] [[version]] 4 0"),
    "copyright": "copyright [[c]] {{8}} all rights reserved",
}

ANY = None
MARKUP = re.compile(r"\[\[|\]\]|\{\{(\d+)\}\}|[^\s\[\]{}]+")
#: A-Z become a-z, and all ASCII characters but letters and digits separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32
             for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


class Match(NamedTuple):
    label: str
    start: int
    end: int


class TemplateAutomaton:
    """Non-deterministic automaton over words; state n of a template leads to the next by its word."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]]):
        self.steps: list[list[tuple[bytes | None, int]]] = []   # by state: word (or any) and next state
        self.skips: list[list[int]] = []                        # by state: states reached without a word
        self.label: dict[int, str] = {}                         # final states
        self.starts: dict[bytes, set[int]] = {}                 # by first word: states after it
        for label, template in [(label, t) for label, found in templates.items()
                                for t in ([found] if isinstance(found, str) else found)]:
            first = self._state()
            last = self._compile(template, first)
            self.label[last] = label
            reached = self._closure({first})
            if last in reached or any(word is ANY for s in reached for word, _ in self.steps[s]):
                raise ValueError(f"template {label!r} must begin with a word of its own")
            for state in reached:
                for word, after in self.steps[state]:
                    self.starts.setdefault(word, set()).add(after)
        self.starts = {word: self._closure(after) for word, after in self.starts.items()}

    def _state(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def _compile(self, template: str, state: int) -> int:
        opened = []
        for part in MARKUP.finditer(template):
            token = part.group()
            if token == "[[":
                opened.append(state)
            elif token == "]]":
                self.skips[opened.pop()].append(state)
            else:
                words = [ANY] * int(part.group(1)) if part.group(1) else words_of(token)
                begin, optional = state, []
                for word in words:
                    after = self._state()
                    self.steps[state].append((word, after))
                    state = after
                    if part.group(1):
                        optional.append(state)
                for early in [begin, *optional] if part.group(1) else []:
                    self.skips[early].append(state)
        if opened:
            raise ValueError(f"unclosed [[ in template: {template}")
        return state

    def _closure(self, states: set[int]) -> set[int]:
        reached, left = set(states), list(states)
        while left:
            for state in self.skips[left.pop()]:
                if state not in reached:
                    reached.add(state)
                    left.append(state)
        return reached

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        """Each place where a template begins, once per label, with its longest extent."""
        starts = self.starts
        for begin in [n for n, word in enumerate(words) if word in starts]:
            states, at, ends = starts[words[begin]], begin + 1, {}
            while True:
                ends.update((self.label[s], at) for s in states if s in self.label)
                if at == len(words) or not states:
                    break
                word = words[at]
                states = self._closure({after for s in states for needed, after in self.steps[s]
                                        if needed is ANY or needed == word})
                at += 1
            for label, end in ends.items():
                yield Match(label, begin, end)


FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
         "labels string, score double")


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per document with what its whole text says about licenses.

    n_words; n_base, first_word and last_word: places of the ``phrases``, their smallest
    and largest word position (null without any); base_labels: labels of the phrases
    found; labels: those and the labels of the ``templates`` found, both distinct,
    sorted and comma-joined; score: share of the words that lie in a match.

    A null or empty text has no words, no labels and score 0.  Rows that repeat give a
    row each.  No rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, automaton = TemplateAutomaton(phrases), TemplateAutomaton(templates)
        for batch in batches:
            rows = [scan(text.as_py() or "", base, automaton) for text in batch.column(1)]
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([])] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[c.cast(t) for c, t in zip(columns, types)]],
                names=[field.split()[0] for field in FOUND.split(", ")])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(run, FOUND)


def scan(text: str, base: TemplateAutomaton, automaton: TemplateAutomaton) -> tuple:
    words = words_of(text)
    plain, more = list(base.matches(words)), list(automaton.matches(words))
    named = {m.label for m in plain}
    covered = {n for m in plain + more for n in range(m.start, m.end)}
    places = [m.start for m in plain]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(named)), ",".join(sorted(named | {m.label for m in more})),
            len(covered) / len(words) if words else 0.0)
