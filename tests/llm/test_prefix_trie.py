"""The trie of conversations against brute force, on made-up conversations that share beginnings."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cardflow.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, words int"


def plain(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie's nodes, by going through every beginning of every conversation."""
    members = defaultdict(list)
    for conv, said in sorted(talks.items()):
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    below = defaultdict(set)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].add(node)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below[node]),
                    sum(len(below[x]) == 1 for x in below[node]), sum((len(members[x]) - 1) * words(x) for x in below[node]), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_nodes_equal_those_of_every_beginning(spark, partitions):
    rng = np.random.default_rng(5)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "one two  three"), (None, None), ("", ""), ("user", "long \n" * 5000)]
    talks = {int(c): [said[i] for i in rng.integers(0, 3 + c % 4, rng.integers(0, 6))] for c in rng.permutation(300)}
    talks |= {c: [said[0], said[2]] for c in range(1000, 1150)} | {c: [said[0]] * 60 for c in (2000, 2001)}  # copies, and very long ones
    rows = [(c, [None, *range(1, 60)][i], *turn, "x", 1) for c, t in talks.items() for i, turn in enumerate(t)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", 1)], TURNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # conversations are dealt into so many ranges
    try:
        got = prefix_trie.conversation_trie(turns, spark.createDataFrame([(c, "x") for c in talks], "conv_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = plain({c: [(r or "", t or "") for r, t in talk] for c, talk in talks.items()})
    assert sorted(map(tuple, got), key=str) == want


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()
