"""The trie against one built in memory from all openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from yardsight.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth int, path string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for opening in sorted(members, key=len, reverse=True):
        convs = members[opening]
        children = [k for k in members if k and k[:-1] == opening]
        words = len(opening[-1][1].split()) if opening else 0
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        found[opening] = (min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs),
                          len(children), sum(found[c][5] for c in children) or 1,
                          (len(convs) - 1) * words + sum(found[c][6] for c in children),
                          hashlib.sha256(ends.encode()).hexdigest())
    return set(found.values())


def frame(spark, conversations):
    # Made-up chat turns; the last two columns clash with names used inside.
    rows = [(c, n, role, text, 0, "") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS).repartition(3)


@pytest.mark.parametrize("waiting,listed", [(5000, 5000), (2, 2)])
def test_random_conversations(spark, monkeypatch, waiting, listed):
    # Small limits let children go before their parent is known, and split long lists of ids.
    monkeypatch.setattr(trie, "WAITING", waiting)
    monkeypatch.setattr(trie, "LIST_IDS", listed)
    rng = random.Random(waiting)
    said = [("user", "hi"), ("user", "how are you"), ("assistant", "fine thank you"), ("", "")]
    conversations = {n: rng.choices(said, k=rng.randint(1, 5)) for n in rng.sample(range(-300, 3000), 250)}
    # One conversation that many repeat, and two long ones that part late.
    conversations |= {n: [("system", "be kind"), ("user", "a b c")] for n in range(5000, 5100)}
    conversations |= {6000 + n: [("user", f"turn {k}") for k in range(300)] + [("user", f"last {n}")] for n in (0, 1)}
    found = trie.prefix_trie(frame(spark, conversations)).collect()
    assert {tuple(r) for r in found} == plain(conversations) and len(found) == len(plain(conversations))


def test_missing_values_and_order(spark):
    rows = [(1, 2, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 0, None, None, 0, ""),
            (None, 0, "user", "left out", 0, ""), (3, 0, "user", "a", 0, ""), (3, 1, "user", "b", 0, ""), (3, 1, "user", "b", 0, "")]
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in found} == plain({1: [a, b], 2: [("", "")], 3: [a, b, b], 4: []})


def test_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(none).collect() == []
    # Conversations without any turn are all at the root.
    only, = trie.prefix_trie(none, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert tuple(only)[:7] == (5, 0, None, 2, 0, 1, 0)
