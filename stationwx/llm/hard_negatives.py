"""Hard negatives for contrastive training: close rows of another label, but not too close.

Anchors are scored against all rows in blocks. The anchors of a group form a minimum spanning
tree. What a row scores at one anchor bounds its score at the next: two anchors ``d`` apart can
differ by at most ``d`` times the row's norm. Only pairs whose bounds overlap the window that
still counts are scored again, and those scores are exact integers.

The first pass finds each anchor's closest rows of its own label (its positives), the second the
best rows of other labels within a window below each positive's score. A task keeps only the best
few per anchor, so what is shuffled grows with anchors and tasks, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.common import runs, stored

BLOCK_ROWS = 4096
GROUP_ANCHORS = 512
BROADCAST_GROUPS = 500
TILE_BLOCKS = 64
HELD_GROUPS = 500

_PACKED = "ids binary, labels binary, width bigint, kind string, vectors binary"
_LARGEST = 1 << 54


def pack_vectors(batch: pa.RecordBatch | pa.Table, scale: int) -> dict:
    """Rows of ``vec_id``, ``label`` and ``vector`` as arrays, components as ``floor(scale * x)``.

    Shorter vectors are filled with zeros.
    """
    column = batch["vector"]
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(1, int(sizes.max(initial=0)))
    vectors = np.zeros((len(sizes), width))
    flat = np.asarray(lists.flatten(), np.float64)
    vectors[np.arange(width) < sizes[:, None]] = np.clip(np.floor(scale * flat), -_LARGEST, _LARGEST)
    peak = np.abs(vectors).max(initial=0)
    kind = "<i2" if peak < 1 << 15 else "<i4" if peak < 1 << 31 else "<i8"
    return {
        "ids": np.asarray(batch["vec_id"], np.int64).tobytes(),
        "labels": np.asarray(batch["label"], np.int64).tobytes(),
        "width": width,
        "kind": kind,
        "vectors": vectors.astype(kind).tobytes(),
    }


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, row["width"])
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), vectors


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of each vector in a minimum spanning tree around a central one."""
    squares = (vectors * vectors).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
    root = int(apart.sum(1).argmin())
    parent, depth = np.full(len(vectors), root), np.zeros(len(vectors), np.int64)
    near, left = apart[root].copy(), np.ones(len(vectors), bool)
    left[root] = False
    for _ in range(len(vectors) - 1):
        following = int(np.where(left, near, np.inf).argmin())
        left[following] = False
        depth[following] = depth[parent[following]] + 1
        closer = left & (apart[following] < near)
        near[closer], parent[closer] = apart[following][closer], following
    return parent, np.sqrt(((vectors - vectors[parent]) ** 2).sum(1)), depth


class Best:
    """The ``keep`` highest scores per key seen so far; equal scores go to the smaller id."""

    def __init__(self, keys: int, keep: int):
        self.keep = keep
        self.key, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.full(keys, np.iinfo(np.int64).min)

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        key, score, ids = (np.concatenate(p) for p in ((self.key, key), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, key))
        key, score, ids = key[order], score[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else key
        rank = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
        kept = rank < self.keep
        self.key, self.score, self.id = key[kept], score[kept], ids[kept]
        full = rank[kept] == self.keep - 1
        self.floor[self.key[full]] = self.score[full]


class AnchorGroup:
    """A group's anchors, their tree, the windows that count, and the best rows found so far.

    Without ``caps`` every anchor has one open window for rows of its own label. With them,
    window ``k`` of an anchor takes rows of other labels from ``low`` to ``high`` percent of
    its ``k``-th cap.
    """

    def __init__(self, row: dict, keep: int, caps: list | None, low: int, high: int):
        self.ids, self.labels, vectors = _unpack(row)
        self.vectors = vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(1))
        self.parent, self.edge, depth = spanning_tree(self.vectors)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        self.same = caps is None
        slots = 1 if self.same else 1 + max((c["slot"] for c in caps), default=0)
        limits = np.iinfo(np.int64)
        self.lowest = np.full((len(self.ids), slots), limits.min if self.same else limits.max)
        self.highest = np.full((len(self.ids), slots), limits.max if self.same else limits.min)
        place = {i: n for n, i in enumerate(self.ids.tolist())}
        for cap in caps or []:
            at = place[cap["anchor_id"]], cap["slot"]
            self.lowest[at] = -(-low * cap["score"] // 100)
            self.highest[at] = high * cap["score"] // 100
        self.best = Best(len(self.ids) * slots, keep)

    def _exact(self, level: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        width = min(self.vectors.shape[1], vectors.shape[1])
        ours, theirs = self.vectors[level, :width], vectors[:, :width]
        if self.norms[level].max() * norms.max(initial=0) < 1 << 52:
            return (ours @ theirs.T).astype(np.int64)
        large = np.vectorize(int, otypes=[object])
        limits = np.iinfo(np.int64)
        return np.clip(large(ours) @ large(theirs).T, limits.min, limits.max).astype(np.int64)

    def scan(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score a block of rows and keep the best."""
        vectors = vectors.astype(np.float64)
        norms = np.sqrt((vectors**2).sum(1))
        slots = self.lowest.shape[1]
        floor = np.maximum(self.lowest, self.best.floor.reshape(-1, slots))
        least, most = (np.empty((len(self.ids), len(ids))) for _ in range(2))
        found = []
        for number, level in enumerate(self.levels):
            wanted = labels == self.labels[level, None]
            wanted = wanted & (ids != self.ids[level, None]) if self.same else ~wanted
            if number:
                # The last term is far above what rounding can take from the bound.
                reach = self.edge[level, None] * norms * (1 + 1e-9) + 1 + 1e-9 * self.norms[level, None] * norms
                least[level] = least[self.parent[level]] - reach
                most[level] = most[self.parent[level]] + reach
                open_ = np.zeros_like(wanted)
                for k in range(slots):
                    open_ |= (most[level] >= floor[level, k, None]) & (least[level] <= self.highest[level, k, None])
                wanted &= open_
                rows = np.flatnonzero(wanted.any(0))
            else:
                rows = np.arange(len(ids))
            scores = self._exact(level, vectors[rows], norms[rows]) if len(rows) else np.zeros((len(level), 0), np.int64)
            least[np.ix_(level, rows)] = most[np.ix_(level, rows)] = scores
            wanted = wanted[:, rows]
            for k in range(slots):
                hit = wanted & (scores >= floor[level, k, None]) & (scores <= self.highest[level, k, None])
                anchor, row = np.nonzero(hit)
                found.append((level[anchor] * slots + k, scores[anchor, row], ids[rows[row]]))
        self.best.add(*(np.concatenate(p) for p in zip(*found)))

    def result(self) -> pa.RecordBatch:
        slots = self.lowest.shape[1]
        return pa.RecordBatch.from_pydict(
            {
                "anchor_id": self.ids[self.best.key // slots],
                "slot": self.best.key % slots,
                "score": self.best.score,
                "vec_id": self.best.id,
            }
        )


def _pack_blocks(rows: DataFrame, scale: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                yield pa.RecordBatch.from_pylist([pack_vectors(batch.slice(start, BLOCK_ROWS), scale)])

    return rows.mapInArrow(pack, _PACKED)


def _pack_groups(anchors: DataFrame, scale: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["group"]):
            row = {"group": group["group"][0].as_py(), **pack_vectors(group, scale)}
            yield pa.RecordBatch.from_pylist([row])

    dealt = anchors.repartition("group").sortWithinPartitions("group", "vec_id")
    return dealt.mapInArrow(pack, f"group bigint, {_PACKED}")


def _best_rows(blocks: DataFrame, groups: DataFrame, keep: int, low: int, high: int) -> DataFrame:
    """The best ``keep`` rows per anchor and window over all blocks.

    Every block meets every group of anchors once. Few groups go whole to every task. Many are
    dealt over tiles of blocks, so that no task takes all blocks of a group.
    """
    count = groups.count()
    if count <= BROADCAST_GROUPS:
        tiles, groups = 1, F.broadcast(groups.withColumn("tile", F.lit(0)))
    else:
        tiles = -(-blocks.count() // TILE_BLOCKS)
        groups = groups.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    sides = blocks.select(
        F.struct("ids", "labels", "width", "kind", "vectors").alias("block"),
        F.pmod(F.xxhash64("ids"), F.lit(tiles)).cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))).alias("group"),
    )
    has_caps = "caps" in groups.columns

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, AnchorGroup] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                number = batch["group"][i].as_py()
                if number not in held:
                    if len(held) >= HELD_GROUPS:
                        yield held.pop(next(iter(held))).result()
                    caps = (batch["caps"][i].as_py() or []) if has_caps else None
                    held[number] = AnchorGroup(batch["anchors"][i].as_py(), keep, caps, low, high)
                held[number].scan(*_unpack(batch["block"][i].as_py()))
        for group in held.values():
            yield group.result()

    pairs = sides.join(groups, ["group", "tile"])
    found = pairs.select("group", "block", "anchors", *(["caps"] if has_caps else [])).mapInArrow(
        scan, "anchor_id bigint, slot bigint, score bigint, vec_id bigint"
    )
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels below it.

    ``vectors`` has ``vec_id``, ``label`` (integer) and ``embedding`` (array of numbers); other
    columns are ignored, and ``is_anchor`` is a condition on ``vec_id``. Rows with a null in any
    of the three, or with a null or non-finite component, are left out; of rows that repeat an
    id the smallest counts. Vectors of different lengths are filled with zeros. Scores are inner
    products of ``floor(scale * x)``, held within 64 bits. Higher scores come first, equal ones
    by ``vec_id``.

    A positive is one of the first ``positives`` other rows of the anchor's label. Its negatives
    are the first ``negatives`` rows of other labels with ``low`` to ``high`` percent of its
    score; a positive without any has no row. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~bad)
    rows = rows.select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), value.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    blocks = stored(_pack_blocks(rows, scale), "vector-blocks")
    # Anchors are read from the input again, since the blocks hold no single rows.
    anchors = rows.where(is_anchor)
    count = -(-anchors.count() // GROUP_ANCHORS)
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count)))
    groups = _pack_groups(anchors.withColumn("group", group), scale)
    groups = stored(
        groups.select("group", F.struct("ids", "labels", "width", "kind", "vectors").alias("anchors")), "anchor-groups"
    )
    closest = stored(_best_rows(blocks, groups, positives, low, high), "positives")
    closest = closest.select(
        "anchor_id",
        (F.col("rank") - 1).cast("bigint").alias("slot"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    caps = closest.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, count))).alias("group")).agg(
        F.collect_list(F.struct("anchor_id", "slot", F.col("positive_score").alias("score"))).alias("caps")
    )
    found = _best_rows(blocks, stored(groups.join(caps, "group"), "anchor-windows"), negatives, low, high)
    return found.join(closest, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
