"""License scan, quality rules, classifier, mix and packing on small made-up texts."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from yardsight.llm import classifier, licenses, mixing, packing, quality_rules

DOCS = "doc_id long, text string, lang string, source string, quality string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, "") for i, t, s in rows], DOCS)


# --- licenses ---------------------------------------------------------------------------

@pytest.mark.parametrize("text,labels", [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
    ("licensed under the apache license 2.0", {"apache-2.0"}),
    ("Licensed under the Apache Public License 2.0", set()),
    ("Copyright (c) 2020 Some Body. All rights reserved.", {"copyright"}),
    ("Copyright one two three four five six seven eight nine all rights reserved", set()),
    ("licensed under", set()),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version.", {"gpl-3.0"}),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", {"gpl-2.0"}),
    ("under the terms of the GNU Lesser General Public License, version 3", set()),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by-4.0"}),
    ("This work is licensed under CC BY 4.0.", {"cc-by-4.0"}),
    ("licensed under the Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc-4.0"}),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License.", {"apache-2.0"}),
    ("Released under the GPLv3", {"gpl-3.0"}),
])
def test_mandatory_wording_must_match(text, labels):
    automaton = licenses.TemplateAutomaton(licenses.TEMPLATES)
    assert {m.label for m in automaton.matches(licenses.words_of(text))} == labels


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """%d. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization.
"""


@pytest.mark.parametrize("text,label,changed", [
    (MIT, "mit-text", ("all copies or substantial", "some copies or substantial")),
    (ISC, "isc", ("appear in all", "appear in most")),
    (BSD % "", "bsd-2-clause", ("must reproduce", "should reproduce")),
    (BSD % (NAMES % 3), "bsd-3-clause", ("without specific prior", "without any")),
    (BSD % (ADVERTISING + NAMES % 4), "bsd-4-clause", ("must display", "may display")),
])
def test_whole_license_texts(text, label, changed):
    automaton = licenses.TemplateAutomaton(licenses.TEMPLATES)
    found = lambda t: [m for m in automaton.matches(licenses.words_of(t))]
    words = len(licenses.words_of(text))
    assert found(text) == [licenses.Match(label, 0, words)]
    assert changed[0] in text and not found(text.replace(*changed))
    assert not found(text[:len(text) // 2])


def test_license_rows(spark):
    rows = docs(spark, [(1, "All rights reserved! CC-BY, all Rights\nreserved", ""), (2, None, ""), (3, "", "")])
    a, b, c = licenses.scan_licenses(rows).orderBy("doc_id").collect()
    assert tuple(a)[:6] == (1, 8, 3, 0, 5, "cc-by,reserved") and a.score == 1.0
    assert tuple(b) == (2, 0, 0, None, None, "", "", 0.0) and tuple(c)[1:] == tuple(b)[1:]


def test_malformed_templates_are_refused():
    for bad in ("[[a b", "{{3}} a", "[[a]]"):
        with pytest.raises(ValueError):
            licenses.TemplateAutomaton({"x": bad})


# --- quality rules ----------------------------------------------------------------------

def test_counts_by_hand(spark):
    text = "a b c\nx a b c a b\n\na b c\n \n*y*"
    q = quality_rules.measure(docs(spark, [(1, text, "")])).first().quality
    # a b c | a b c | a b (c across the line) ... every word but x and *y* is in a repeated window.
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines) == (13, 15, 2, 1)
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
    assert q.n_repeat_words == len(covered)


def test_binomial_tail_and_cutoff():
    assert math.isclose(quality_rules.binomial_tail(2, 10, 0.3), sum(math.comb(10, i) * .3**i * .7**(10 - i) for i in range(3)))
    cuts = len(quality_rules.CUTOFFS)
    # Nothing good is lost up to the fourth cutoff; after that too much is.
    lost, caught = [0] * 4 + [500] * (cuts - 4), [0, 5, 9, 9] + [99] * (cuts - 4)
    assert quality_rules.choose_cutoff(2000, lost, caught, 0.005, 0.01) == quality_rules.CUTOFFS[2]
    assert quality_rules.choose_cutoff(100, lost, caught, 0.005, 0.01) is None


def test_certified_rule_rejects_symbols_only(spark):
    good = [(i, " ".join(f"word{i}x{k}" for k in range(60)), "") for i in range(1500)]
    bad = [(5000 + i, " ".join(f"w{i}x{k}####" for k in range(60)), "") for i in range(60)]
    table = docs(spark, good + bad + [(9000, None, ""), (9001, "few words", "")])
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in bad[:40]], "doc_id long, quality int")
    kept = {r.document.doc_id for r in quality_rules.judge_quality(table, labels).where("kept").collect()}
    assert kept == {i for i, *_ in good}
    unlabelled = quality_rules.judge_quality(table, labels.limit(0)).where("kept").count()
    assert unlabelled == len(good) + len(bad)


def test_few_labels_certify_a_joint_ladder(spark):
    # 250 good documents; some of them repeat their lines, which must not keep symbols from being certified.
    prose = lambda i: "\n".join(f"word{i}x{k}" for k in range(60))
    good = [(i, prose(i) + "\nsame" * (20 if i < 15 else 0), "") for i in range(250)]
    bad = [(5000 + i, " ".join(f"w{i}x{k}#" for k in range(60)), "") for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in bad[:20]], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs(spark, good + bad), labels)
    assert {r.document.doc_id for r in judged.where("kept").collect()} == {i for i, *_ in good}


def test_rare_languages_are_judged_together(spark):
    # Ten languages with 40 good documents each: too few alone, enough together.  One more has enough of its own.
    text = lambda i, mark: " ".join(f"word{i}x{k}{mark}" for k in range(60))
    rows = [(i, text(i, ""), f"l{i % 10}") for i in range(400)] + [(i, text(i, ""), "own") for i in range(400, 800)]
    bad = [(5000 + i, text(i, "####"), f"l{i % 10}" if i % 2 else "never labelled") for i in range(40)]
    bad += [(6000 + i, text(i, "####"), "own") for i in range(40)]
    table = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in rows] + [(i, 0) for i, *_ in bad if i % 4], "doc_id long, quality int")
    judged = quality_rules.judge_quality(table, labels)
    assert {r.document.doc_id for r in judged.where("kept").collect()} == {i for i, *_ in rows}


def test_without_base_rules_short_documents_stay(spark):
    good = [(i, f"short text {i}", "") for i in range(300)]
    bad = [(900 + i, f"#### $$$$ {i}", "") for i in range(30)]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in bad[:20]], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs(spark, good + bad), labels, base_rules=False)
    assert {r.document.doc_id for r in judged.where("kept").collect()} == {i for i, *_ in good}
    assert judged.where("base_failed").count() == 330
    assert quality_rules.judge_quality(docs(spark, good).limit(0), labels).count() == 0


def test_ladder_only_gets_stricter():
    for before, after in zip(quality_rules.LADDER, quality_rules.LADDER[1:]):
        assert all(after[r] <= before[r] for r in before) and after != before
    assert set(quality_rules.LADDER[-1].values()) == {quality_rules.CUTOFFS[-1]}
    assert quality_rules.certified_step(190, [0] * len(quality_rules.LADDER), 0.0125) is None
    assert quality_rules.certified_step(220, [0, 0, 50], 0.0125) == quality_rules.LADDER[1]


# --- classifier -------------------------------------------------------------------------

def test_classifier_on_held_out_documents(spark):
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{n}" for n in rng.integers(0, 500, 80)]
        kind = i % 3
        if kind == 0:
            words[int(rng.integers(80))] = "nasty"
        if kind == 1:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), ""))
        if i < 400:
            labels.append((i, int(kind != 1), int(kind == 0)))
    table = docs(spark, rows + [(1000, None, ""), (1001, "", "")])
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.document.doc_id: r.grading for r in classifier.grade_documents(table, known).collect()}
    right = [found[i].kept == (i % 3 == 2) for i in range(400, 600)]
    assert sum(right) >= 190 and 1000 in found
    assert all(0 <= g.expected_grade <= 2 for g in found.values())
    nothing = classifier.grade_documents(table, known.limit(0)).first().grading
    assert nothing.kept and nothing.expected_grade is None


def test_labels_of_absent_documents_take_no_place(spark):
    table = docs(spark, [(i, "nasty words" if i % 2 else "fine words", "") for i in range(40)])
    grades = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 1, 0, 2) AS grade")
    model = classifier.train(table, grades, max_labelled=40)
    assert model is not None and model.score("fine words") > model.score("nasty words")
    assert classifier.train(table, grades.where("doc_id >= 40"), max_labelled=40) is None


# --- mix --------------------------------------------------------------------------------

def test_mix_meets_targets(spark):
    rows = [(n, "w " * (1 + n % 9), s) for n, s in enumerate(["a"] * 50 + ["b"] * 300 + ["c"] * 20 + [None] * 40)]
    found = mixing.mix(docs(spark, rows + [(999, None, "a"), (998, "", "b")])).collect()
    assert len(found) == len(rows) + 2
    source, taken, target = dict((n, s) for n, _, s in rows) | {999: "a", 998: "b"}, defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert target[source[r.doc_id]] <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    times = [r.passes[0].time for r in found if r.passes]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in found), rel_tol=1e-9)


def test_due_time_inverts_the_schedule(spark):
    for schedule in mixing.SCHEDULES:
        times = spark.range(0, 101).select(mixing.due_time(schedule, mixing.F.col("id") / 100).alias("t")).collect()
        grid = np.linspace(0, 1, 20001)
        weight = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        reached = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)]) / np.sum((weight[1:] + weight[:-1]) / 2)
        assert np.allclose(np.interp([r.t for r in times], grid, reached), np.linspace(0, 1, 101), atol=1e-4)


def test_mix_of_nothing(spark):
    assert mixing.mix(docs(spark, []).limit(0)).count() == 0
    assert mixing.mix(docs(spark, [(1, None, None)])).first().taken == 0
    order = mixing.training_order(docs(spark, [(1, "a b", "x"), (2, "c", "y")]))
    assert order.columns == ["doc_id", "text", "lang", "source", "quality"] and order.count() >= 2


# --- packing ----------------------------------------------------------------------------

def test_differencing_gives_near_equal_windows():
    sizes = [int(x) for x in np.random.default_rng(2).integers(1, 200, 300)]
    totals = [total for total, _ in packing.balance(sizes, 10)]
    assert sum(totals) == sum(sizes) and max(totals) - min(totals) <= 2
    members = packing.near_equal_windows(sizes, 1024)
    assert sorted(n for window in members for n in window) == list(range(300))
    assert max(sum(sizes[n] for n in window) for window in members) <= 1024


def test_packed_pieces_cover_every_document_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, None, ""), (2, "", ""), (3, "word " * 5000, ""), (4, "  odd \t\n\n gaps  ", ""), (4, "again", ""),
            (5, "a<|endoftext|>b", "")] + [(10 + n, f"text {n} " * (n * 7 % 90), "") for n in range(80)]
    found = packing.pack_documents(docs(spark, rows), path).collect()
    library, left = Tokenizer.from_file(path), defaultdict(int)
    for i, text, _ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in found if r.doc_id == i and r.doc_tokens == len(ids))
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1].tolist()]
        assert sum(p[1] for p in pieces) == len(ids)
        assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for start, length, crc in pieces)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == left[r.sequence_id]
        left[r.sequence_id] += r.length
    assert max(left.values()) <= 1024
    assert packing.pack_documents(docs(spark, rows).limit(0), path).count() == 0
