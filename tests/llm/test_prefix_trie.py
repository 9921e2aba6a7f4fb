"""The trie compared with one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from paygrid.llm.prefix_trie import RESULT, conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(convs: list[tuple]) -> set[tuple]:
    members: dict[tuple, list] = {}
    for conv, turns, _ in convs:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv, len(path)))
    children: dict[tuple, list] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below))
    rows = set()
    for node, found in members.items():
        ends = ",".join(str(conv) for conv, length in sorted(found) if length == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(found)[0], len(node), parent, len(found), len(children[node]), *sums[node], digest))
    return rows


def invented(seed: int) -> list[tuple]:
    """Made-up chats: many equal ones, many with a common start, a few long ones."""
    draw = random.Random(seed)
    rows = []
    for conv in range(400):
        turns = [("user" if k % 2 else "bot", draw.choice(["", "a", "bb", "é🙂", None])) for k in range(draw.choice([0, 1, 2, 3, 5]))]
        turns = [("user", "hello"), ("bot", "hi")] + turns if conv % 3 else turns
        turns = [("user", "again")] * 40 + turns if conv % 50 == 7 else turns
        turns = [("user", "same"), ("bot", "old")] if conv % 4 == 1 else turns
        rows.append((conv * 7 % 400, None if conv % 97 == 0 else turns, "kept out"))
    return rows


@pytest.mark.parametrize("shard", [40, 300, 1_000_000])
def test_equals_a_plain_trie(spark, shard):
    rows = invented(shard)
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), shard=shard).collect()
    assert len(found) == len(plain_trie(rows))
    assert {tuple(row[name] for name in RESULT) for row in found} == plain_trie(rows)


def test_empty_table_and_conversations_without_turns(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, None, ""), (2, [], "")]
    (root,) = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(root[name] for name in RESULT)} == plain_trie(rows)
