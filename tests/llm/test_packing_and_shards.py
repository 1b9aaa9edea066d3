"""Packing as an exact round trip of token ids, and shards as a partition of the rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationwx.llm import packing, sharding
from tests.llm.conftest import ODD_TEXTS, sentence


def check_windows(pieces, window):
    """Sequences without gaps or overlaps and at most ``window`` ids long; returns their lengths."""
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= window
    return [sum(n for _, n in parts) for parts in by_sequence.values()]


def test_pieces_give_back_all_ids(documents, tokenizer_file):
    rng = random.Random(5)
    texts = ODD_TEXTS + [sentence(rng, int(rng.lognormvariate(5, 1.5)) + 1) for _ in range(150)]
    texts.append(sentence(rng, 9000))
    pieces = packing.pack_documents(documents(list(enumerate(texts))), tokenizer_file, end_id=1).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[i], key=lambda p: p["start"])
        assert [p["start"] for p in parts] == [0, *np.cumsum([p["length"] for p in parts])[:-1].tolist()]
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == expected, text
        assert {p["doc_tokens"] for p in parts} == {len(expected)}
    filled = check_windows(pieces, 2048)
    assert sum(filled) / (2048 * len(filled)) > 0.9


def test_repeated_rows_are_packed_each(documents, tokenizer_file):
    pieces = packing.pack_documents(documents([(7, "a b c")] * 3 + [(None, None)]), tokenizer_file, 1).collect()
    assert sum(p["length"] for p in pieces) == 3 * 4 + 1
    assert packing.pack_documents(documents([]), tokenizer_file, 1).count() == 0


def test_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(6)
    a, b = rng.random((12, 30)), rng.random(12) * 5
    b[3] = -2
    x = packing.non_negative_least_squares(a, b)
    gradient = a.T @ (b - a @ x)
    assert (x >= 0).all() and gradient.max() < 1e-6 and np.abs(gradient[x > 0]).max() < 1e-6


@pytest.mark.parametrize("hot", [0, 200])
def test_shards_are_gapless_and_equal_in_bytes(documents, hot):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.randint(0, 60))) for i in range(400)]
    rows += [(1000 + i, "the same text " * 9) for i in range(hot)] + list(enumerate(ODD_TEXTS, 2000))
    rows += [rows[0], (None, "no id")]
    docs = documents(rows)
    sharded = sharding.shard_by_bytes(docs, shards=8)
    assert set(sharded.columns) == {*docs.columns, "slot"}
    found = sharded.collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in found) == sorted((i or -1, t or "") for i, t in rows)
    assert {r["_key"] for r in found} == {"k"}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_no_rows_give_no_shards(documents):
    assert sharding.shard_by_bytes(documents([]), shards=8).count() == 0


def test_written_shards_read_back(spark, documents, scratch):
    docs = documents([(i, "text " * i) for i in range(50)])
    sharding.write_shards(sharding.shard_by_bytes(docs, shards=3), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 50 and back.select("shard").distinct().count() == 3
