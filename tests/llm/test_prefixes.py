import hashlib
import random
from collections import defaultdict

import pytest

from coinlens.llm import prefixes
from coinlens.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(turns, ids):
    """The nodes of a dictionary of beginnings, sorted."""
    talks = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(set)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].add(conv)
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
        len(children[node]), sum(not children[n] for n in below(node)),
        sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if talks[c] == node).encode())
        .hexdigest()) for node, convs in members.items())


def found_tree(spark, turns, ids):
    found = prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(3),
                        spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(found.fillna(-1, "parent_conv_id").collect())


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_plain_tree(spark, monkeypatch, seed):
    monkeypatch.setattr(prefixes, "_IDS_A_BLOCK", 3)
    chance = random.Random(seed)
    turns = [(conv * 3 - 20, turn, "user", chance.choice(["", "a", "bc"]) + "é" * turn)
             for conv in range(60) for turn in range(chance.randint(0, 5))]
    ids = [conv * 3 - 20 for conv in range(60)]
    assert found_tree(spark, turns, ids) == plain_tree(turns, ids)


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, None, None, None), (1, 0, "user", "a"), (2, 5, "", ""),
             (2, 5, "", ""), (3, 0, "b", "x"), (3, 0, "a", "y"), (3, 0, "a", "x"), (4, 0, "a", "x"),
             (None, 0, "user", "lost"), (5, 1, "user", "long " * 50_000), (5, 2, None, "é")]
    assert found_tree(spark, turns, [1, 2, 3, 4, 5, 6, None, 6]) == plain_tree(turns, range(1, 7))


def test_one_long_conversation(spark):
    turns = [(c, i, "user", str(i)) for c in (7, 8) for i in range(400 * (c - 6))]
    assert found_tree(spark, turns, [7, 8])[:1] == [(7, 0, -1, 2, 1, 1, sum(
        len(str(i)) for i in range(400)), hashlib.sha256(b"").hexdigest())]


def test_no_rows(spark):
    assert found_tree(spark, [], []) == []
    assert len(found_tree(spark, [], [4, 5])) == 1
