"""Hard negatives against all pairs, scored plainly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationwx.llm import hard_negatives
from stationwx.llm.common import share_package

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, slot int"


def expected_rows(rows, every):
    """All triples by brute force from ``{vec_id: (label, vector)}``."""
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in rows.items()}
    out = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in whole.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("broadcast", [500, 0])
def test_triples_match_all_pairs(spark, monkeypatch, broadcast):
    share_package(spark)
    monkeypatch.setattr(hard_negatives, "BROADCAST_GROUPS", broadcast)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TILE_BLOCKS", 2)
    monkeypatch.setattr(hard_negatives, "HELD_GROUPS", 2)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    # Coarse values give many equal scores.
    vectors = np.round((centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 8)) * 0.3) * 4) / 16
    rows = {i * 2: (int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)}
    table = [(i, label, v, "x", 1) for i, (label, v) in rows.items()]
    odd = [(1, None, [1.0], "", 0), (10_000, 1, None, "", 0), (20_000, 1, [None], "", 0), (30_000, 2, [float("nan")], "", 0), (None, 1, [1.0], "", 0)]
    got = hard_negatives.mine_hard_negatives(
        spark.createDataFrame([*table, *table[:40], *odd], SCHEMA).repartition(5), F.col("vec_id") % 10 == 0
    )
    assert sorted(map(tuple, got.collect())) == expected_rows(rows, 10)


def test_odd_vectors_have_a_defined_result(spark):
    share_package(spark)
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    large = [(0, 1, [3e30, 0.0], "", 0), (1, 1, [2e30], "", 0), (2, 2, [1.0], "", 0), (3, 2, [], "", 0)]
    hard_negatives.mine_hard_negatives(spark.createDataFrame(large, SCHEMA), F.col("vec_id") == 0).collect()


def test_far_rows_are_not_scored_again(monkeypatch):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(10, 16)), 40, axis=0) + rng.normal(size=(400, 16)) * 0.01
    table = pa.table({"vec_id": np.arange(400), "label": np.arange(400) % 3, "vector": vectors.tolist()})
    packed = hard_negatives.pack_vectors(table, 256)
    group = hard_negatives.AnchorGroup(packed, 5, None, 50, 95)
    scored, exact = [], group._exact
    monkeypatch.setattr(group, "_exact", lambda l, v, n: scored.append(len(l) * len(v)) or exact(l, v, n))
    group.scan(*hard_negatives._unpack(packed))
    scored.clear()
    group.scan(*hard_negatives._unpack(packed))
    assert sum(scored) < 400 * 400 / 2
