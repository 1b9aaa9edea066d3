"""The tree of shared beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from stationwx.llm import conversation_trie
from stationwx.llm.common import share_package

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def expected_nodes(conversations):
    """Every node by brute force from ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        own = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += own
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
            len(children.get(node, ())), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("shard_rows", [0, 25, 1 << 16])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, shard_rows):
    share_package(spark)
    monkeypatch.setattr(conversation_trie, "CHUNK_ROWS", 50)
    rng = random.Random(shard_rows)
    # Made-up turns from few texts, so that many conversations begin alike.
    texts = ["", "hello there", "a  b\tc", "x\x1cy é", "one two three four"]
    conversations = {
        c: [(rng.choice(["user", ""]), rng.choice(texts[: 2 + d])) for d in range(rng.randint(0, 5))]
        for c in rng.sample(range(200_000), 150)
    }
    conversations[70_000] = [("user", f"turn {i}") for i in range(60)]
    rows = [(c, i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id bigint")
    got = conversation_trie.prefix_trie(turns, ids, shard_rows=shard_rows).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == expected_nodes(conversations)


def test_missing_numbers_come_first_and_repeated_turns_stay(spark):
    share_package(spark)
    rows = [(1, 2, "a", "late", "", 0), (1, None, "a", "first", "", 0), (1, 2, "a", "late", "", 0)]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(r.depth for r in got.collect()) == [0, 1, 2, 3]
    same = [(2, 0, "a", "first", "", 0), (2, 1, "a", "late", "", 0)]
    both = conversation_trie.prefix_trie(spark.createDataFrame(rows + same, TURNS))
    assert sorted((r.depth, r.n_convs) for r in both.collect()) == [(0, 2), (1, 2), (2, 2), (3, 1)]
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_know_their_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = conversation_trie.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
