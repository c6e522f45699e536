"""Near-duplicates against all-pairs comparison of the same fingerprints."""

from __future__ import annotations

import random

from yardsight.llm.simhash import fingerprint, keep_one_of_each, linked_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string"


def test_every_link_is_found(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    marks = {s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3, 4, 5, 6)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    frame = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    for most in (0, 1, 4):
        found = {(r.a, r.b) for r in linked_fingerprints(frame, most).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}


def test_components_follow_chains_of_links(spark):
    # Made-up text; each document changes one more word than the one before.
    words = [f"w{n}" for n in range(400)]
    rows = []
    for n in range(12):
        words[n * 30] = f"other{n}"
        rows.append((50 - n, " ".join(words), ""))
    rows += [(90, None, ""), (91, "", ""), (92, " \n", ""), (93, "Short text", ""), (94, "short TEXT", ""), (94, "short text", "")]
    ids = {i: fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (ids[a] ^ ids[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates(frame).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == root
    kept = keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_rows_without_an_id_and_no_rows(spark):
    frame = spark.createDataFrame([(None, "a b c d e", ""), (None, "a b c d e", ""), (None, "x", "")], SCHEMA)
    assert near_duplicates(frame).count() == 3
    assert sorted(r.text for r in keep_one_of_each(frame).collect()) == ["a b c d e", "x"]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_repeated_ids_lose_no_text(spark):
    a, b = ("alpha one two three four five six", "beta seven eight nine ten eleven twelve")
    rows = [(3, b, ""), (7, a, ""), (7, b, ""), (7, a, ""), (8, a, ""), (None, b, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, b), (7, a)]
