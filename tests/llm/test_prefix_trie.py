"""The burst trie against a brute-force one, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bizprofile.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, above string"


def brute_force(conversations):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        way = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
        ends[way].append(conv_id)
        for d in range(len(way) + 1):
            members[way[:d]].append(conv_id)
            if d:
                below[way[:d - 1]].add(way[:d])
    leaves, saved, nodes = {}, {}, []
    for way in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", way[-1][1])) if way else 0
        leaves[way] = sum(leaves[b] for b in below[way]) or 1
        saved[way] = sum(saved[b] for b in below[way]) + (len(members[way]) - 1) * words
        nodes.append((min(members[way]), len(way), min(members[way[:-1]]) if way else None, len(members[way]), len(below[way]),
                      leaves[way], saved[way], hashlib.sha256(",".join(map(str, sorted(ends[way]))).encode()).hexdigest()))
    return sorted(nodes, key=str)


def made_up_conversations(seed, count):
    """Random walks over few turns, many copies of one, a long one, and odd rows."""
    rng = random.Random(seed)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), (None, ""), ("user", None), ("use", "r:a b"), None]
    walks = [rng.choices(turns, k=rng.choice([0, 1, 2, 3, 4, 9])) for _ in range(count)]
    walks += [[turns[0], turns[1], turns[2]]] * count + [[turns[0]] * 300, [turns[0]] * 300 + [turns[1]], None]
    return list(zip(rng.sample(range(-5000, 50_000), len(walks)), walks))


@pytest.mark.parametrize("seed, capacity", [(1, 2000), (2, 50), (3, 3)])
def test_nodes_equal_brute_force(spark, seed, capacity):
    conversations = made_up_conversations(seed, 150)
    table = spark.createDataFrame([(*c, 1, "x") for c in conversations] + [(None, None, 1, "x")], SCHEMA)
    got = prefix_trie(table, capacity)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_conversation_without_turns_is_a_root(spark):
    [row] = prefix_trie(spark.createDataFrame([(7, [], 1, "x")], SCHEMA)).collect()
    assert tuple(row) == (7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())
