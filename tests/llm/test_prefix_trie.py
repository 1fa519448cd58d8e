"""The prefix trie against every prefix of small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, container string"


def expected_nodes(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def sums(path):
        below = [sums(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *sums(p),
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members}


def made_up_conversations() -> dict[int, list[tuple]]:
    """Made up for the test: shared openings, copies, one crowded opening and one long conversation."""
    draw = random.Random(3)
    said = [("user", "Hello"), ("assistant", "Hi ✓"), ("user", ""), ("", "Hello"), ("user", "Why?\n"), ("us", "erHello")]
    found = {c * 40_000: draw.choices(said, k=draw.randint(0, 6)) for c in range(80)}
    found |= {c: [said[0], said[1], said[0], *draw.choices(said, k=draw.randint(0, 3))] for c in range(1, 60)}
    found |= {c: said[:3] for c in range(200, 230)}
    return found | {-5: said[:2] * 150, 99: []}


@pytest.mark.parametrize("most", [3, 40, 2000])
def test_nodes_match_all_prefixes(spark, most):
    conversations = made_up_conversations()
    rows = [(c, k or None, role or None, text or None, 1, "clash") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", 1, "clash"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, most)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_nodes(conversations)


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = spark.createDataFrame([(1, 2, "user", "b", 0, ""), (1, 2, "user", "b", 0, ""), (1, None, "user", "a", 0, "")], SCHEMA)
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in prefix_trie(rows).collect()} == expected_nodes({1: [a, b, b]})
    assert prefix_trie(rows.limit(0)).count() == 0


def test_very_long_texts_and_conversations(spark):
    turns = [("user", f"é{k}" * 200_000 if k == 7 else f"{k}") for k in range(3000)]
    conversations = {5: turns, 6: turns[:2500], 7: turns[:2500]}
    rows = [(c, k, *turn, 0, "") for c, said in conversations.items() for k, turn in enumerate(said)]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), most=1).collect()}
    assert len(found) == 3001
    assert (5, 2500, 5, 3, 1, 1, 0 + 2 * len("2499"), hashlib.sha256(b"6,7").hexdigest()) in found
    saved = 2 * sum(len(text.encode()) for _, text in turns[:2500])
    assert (5, 0, None, 3, 1, 1, saved, hashlib.sha256(b"").hexdigest()) in found
