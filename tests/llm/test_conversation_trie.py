"""Shared beginnings of conversations against direct counting. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from gaugekit.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, conv string"


def counted(conversations):
    """The same table, found by listing every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(i for i in ids if conversations[i] == node)
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("turns_per_task", [3, 10_000])
def test_nodes_equal_direct_counting(spark, turns_per_task):
    rng = random.Random(turns_per_task)
    said = {i: tuple((rng.choice("ua"), "w " * rng.randint(0, 3)) for _ in range(rng.choice((0, 1, 2, 3, 6)))) for i in range(300)}
    said |= {i: said[7] + (("a", str(i % 40)),) for i in range(300, 500)} | {70_000 * i: said[3] for i in range(1, 9)}
    table = spark.createDataFrame(list(said.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    rows = [tuple(r) for r in conversation_trie.prefix_nodes(table, turns_per_task).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == counted(said)


def test_odd_turns_have_a_defined_order(spark):
    rows = [(1, 2, "user", "b", "x"), (1, 2, "user", "a", "x"), (1, None, None, None, "x"), (1, 2, "user", "a", None), (None, 1, "user", "lost", None)]
    (told,) = conversation_trie.ordered_turns(spark.createDataFrame(rows, TURNS)).collect()
    assert [tuple(t) for t in told["turns"]] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_nodes(conversation_trie.ordered_turns(spark.createDataFrame([], TURNS))).collect() == []


def test_double_array_finds_exactly_what_was_added():
    rng = np.random.default_rng(1)
    tree, known, level = conversation_trie.DoubleArray(), {}, np.zeros(1, np.int64)
    for _ in range(6):
        pairs = sorted({(int(p), int(c)) for p in level for c in rng.choice(5000, rng.integers(1, 12))})
        parents, children = np.array(pairs).T
        tree.add(parents, children)
        slots = tree.step(parents, children)
        known |= dict(zip(pairs, slots.tolist(), strict=True))
        level = np.sort(rng.choice(slots, min(len(slots), 300), replace=False))
    assert len(set(known.values())) == len(known) and min(known.values()) > 0
    parents, children = np.array(list(known)).T
    assert tree.step(parents, children).tolist() == list(known.values())
    wrong = [(p, c + 1) for p, c in known if (p, c + 1) not in known]
    assert (tree.step(*np.array(wrong).T) == -1).all()
    assert tree.size < 3 * len(known) + 5000
