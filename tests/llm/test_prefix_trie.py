"""The trie of conversation beginnings against one built turn by turn; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from classbins.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, node string, depth int"


def expected(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members: dict[tuple, list[tuple[int, int]]] = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c, size in sorted(own) if size == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(own)[0], len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations: list[tuple], partitions: int) -> list[tuple]:
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame([(i, turns, "clash", 1) for i, turns in conversations], SCHEMA)
        return sorted((tuple(r) for r in prefix_trie(table).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 8)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_a_trie_built_turn_by_turn(spark, partitions):
    """Many copies, shared beginnings and turnless conversations, over slices that cut through them."""
    rng = random.Random(partitions)
    texts = ["hi", "hello there", "", "ünï", "bye"]
    rows = []
    for conv_id in rng.sample(range(5000), 700):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))]
        rows.append((conv_id, [("user", "same"), ("assistant", "copy")] if rng.random() < 0.4 else turns))
    rows.append((9000, [("user", str(i)) for i in range(500)]))
    assert found(spark, rows, partitions) == expected(rows)


def test_missing_parts_count_as_empty(spark):
    rows = [(5, None), (3, []), (4, [(None, "a"), ("user", None)]), (2, [("", "a"), ("user", "")]), (None, [("user", "a")])]
    assert found(spark, rows, 3) == expected([(5, []), (3, []), (4, [("", "a"), ("user", "")]), (2, [("", "a"), ("user", "")])])
    assert found(spark, [(1, None), (2, [])], 3) == expected([(1, []), (2, [])])
    assert found(spark, [], 3) == []
