"""The tree of shared beginnings of conversations, with what sharing them saves.

Conversations that begin with the same turns can share one cached prefix. Every distinct
sequence of first turns is a node. Nodes are found by prefix digests, each made from the
parent's digest and the turn, and dealt into shards of whole subtrees. A shard gives each of
its nodes a slot by a minimal perfect hash, keeps counts in flat arrays in slot order, and adds
them up through an array of parent slots, deepest nodes first.

Nodes with more than ``shard_rows`` turns below them belong to no shard. They form the tree's
crown, which has few nodes for that reason, and is added up last in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.common import stored
from stationwx.llm.words import mix

SHARD_ROWS = 1 << 16
CROWN_NODES = 1 << 20
CHUNK_ROWS = 1 << 17
ROOT = bytes(16)

_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ["n_children", "n_leaves", "saved_tokens"]


class SlotTable:
    """A minimal perfect hash: ``n`` distinct 128-bit keys get the slots ``0`` to ``n - 1``.

    Keys that fall on a place of their own take it; the others try again in a smaller round.
    The keys are kept in slot order, so that a look-up tells an unknown key from a known one.
    """

    def __init__(self, keys: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys, 0
        while len(left):
            size = 2 * len(left)
            at = self._places(left, size)
            alone = np.bincount(at, minlength=size) == 1
            self.rounds.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._slots(keys)] = keys

    def _places(self, keys: np.ndarray, size: int, number: int | None = None) -> np.ndarray:
        number = len(self.rounds) if number is None else number
        mixed = mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(number)))
        return (mixed % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for number, (alone, rank) in enumerate(self.rounds):
            at = self._places(keys[open_], len(alone), number)
            slots[open_[alone[at]]] = rank[at[alone[at]]]
            open_ = open_[~alone[at]]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots, and -1 for keys that the table doesn't hold."""
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(1), slots, -1)


def _digests(column: pa.Array) -> np.ndarray:
    """A column of 16-byte digests as pairs of integers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def add_up(nodes: pa.Table) -> pa.Table:
    """Fill in the counts of whole subtrees, given what each node gets from outside the table.

    Adds ``parent_conv_id``, null for nodes whose parent isn't in the table.
    """
    keys = _digests(nodes["node"])
    table = SlotTable(keys)
    slot, above = table.slots(keys), table.slots(_digests(nodes["parent"]))
    columns = {}
    for name in ["conv_id", "depth", "n_convs", "words", *_COUNTS]:
        columns[name] = np.zeros(len(keys), np.int64)
        columns[name][slot] = nodes[name].to_numpy()
    parent = np.full(len(keys), -1)
    parent[slot] = above
    children, leaves, saved = (columns[name] for name in _COUNTS)
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (columns["n_convs"] - 1) * columns["words"]
    inner = np.flatnonzero(parent >= 0)
    inner = inner[np.argsort(-columns["depth"][inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(columns["depth"][inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    for name in _COUNTS:
        nodes = nodes.set_column(nodes.column_names.index(name), name, pa.array(columns[name][slot]))
    known = pa.array(columns["conv_id"][above], mask=above < 0)
    return nodes.append_column("parent_conv_id", known)


_NODE_SCHEMA = (
    "node binary, parent binary, shard binary, conv_id bigint, depth bigint, n_convs bigint,"
    " words bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)


def _add_up_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take sorted shards together up to about ``CHUNK_ROWS`` nodes, never cutting one."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if size >= CHUNK_ROWS and batch.num_rows:
            shards, last = batch["shard"].to_pylist(), held[-1]["shard"][-1].as_py()
            same = next((i for i, s in enumerate(shards) if s != last), len(shards))
            if same:
                held.append(batch.slice(0, same))
            if same < len(shards):
                yield from add_up(pa.Table.from_batches(held)).to_batches()
                held, size = [], 0
            batch = batch.slice(same)
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield from add_up(pa.Table.from_batches(held)).to_batches()


def _prefix_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's node and parent, from turns sorted by conversation and place."""
    conversation, digest = None, ROOT
    for batch in batches:
        nodes, parents = [], []
        for conv_id, turn in zip(batch["conv_id"].to_pylist(), batch["turn"].to_pylist()):
            if conv_id != conversation:
                conversation, digest = conv_id, ROOT
            parents.append(digest)
            digest = blake2b(digest + turn, digest_size=16).digest()
            nodes.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["depth"], batch["below"], batch["words"], pa.array(nodes), pa.array(parents)],
            ["conv_id", "depth", "below", "words", "node", "parent"],
        )


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined by commas, from lists sorted by node and range."""
    node, total = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [total.hexdigest()]})

    for batch in batches:
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key != node:
                if total:
                    yield result()
                node, total = key, sha256(ids.encode())
            else:
                total.update(b"," + ids.encode())
    if total:
        yield result()


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its node and parent node, depth, words, and the turns after it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").alias("number"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
    )
    conversation = Window.partitionBy("conv_id")
    place = F.row_number().over(conversation.orderBy(F.col("number").asc_nulls_first(), "turn"))
    placed = rows.withColumn("depth", place.cast("bigint")).withColumn(
        "below", F.count(F.lit(1)).over(conversation) - F.col("depth")
    )
    return (
        placed.sortWithinPartitions("conv_id", "depth")
        .select("conv_id", "turn", "depth", "below", "words")
        .mapInArrow(
            _prefix_digests,
            "conv_id bigint, depth bigint, below bigint, words bigint, node binary, parent binary",
        )
    )


def _crown(steps: DataFrame, shard_rows: int) -> DataFrame:
    """Nodes with more than ``shard_rows`` turns below, or so many more that the crown stays small."""
    below = stored(steps.groupBy("node").agg(F.sum("below").alias("below")).where(F.col("below") > shard_rows), "trie-crown")
    while below.where(F.col("below") > shard_rows).count() > CROWN_NODES:
        shard_rows *= 2
    return below.where(F.col("below") > shard_rows).select(F.col("node").alias("_crown"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """All distinct beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow their numbers, null
    first; equal numbers follow a fixed order of their content. A null role or text counts as
    empty, rows without a ``conv_id`` are left out, other columns are ignored.
    ``conversations`` may name more conversations (``conv_id``), which have no turns then. With
    no conversation at all there is no node.

    Returns per node: ``conv_id``, the smallest that begins so; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, the conversations that begin so; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree; ``saved_tokens``, the words that
    need no second reading in its subtree if every node is read once; and ``ends_sha256``, the
    SHA-256 of the comma-joined ids of the conversations that end here.
    """
    steps = stored(prefixes(turns), "trie-steps")
    ids = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"))
        ids = ids.union(named).distinct()
    ids = stored(ids, "trie-conversations")

    # Along a conversation crown nodes come first; its first other node names the shard.
    marked = steps.join(F.broadcast(_crown(steps, shard_rows)), F.col("node") == F.col("_crown"), "left")
    first = F.min(F.when(F.col("_crown").isNull(), F.struct("depth", "node")))
    shard = first.over(Window.partitionBy("conv_id"))["node"]
    none = [F.lit(0).cast("bigint").alias(c) for c in _COUNTS]
    nodes = stored(
        marked.withColumn("shard", F.when(F.col("_crown").isNull(), shard))
        .groupBy("node")
        .agg(
            F.min("parent").alias("parent"),
            F.min("shard").alias("shard"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.count(F.lit(1)).alias("n_convs"),
            F.min("words").alias("words"),
        )
        .select("*", *none),
        "trie-nodes",
    )
    summed = f"{_NODE_SCHEMA}, parent_conv_id bigint"
    low = stored(
        nodes.where("shard IS NOT NULL")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_add_up_shards, summed),
        "trie-shards",
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("bigint")
    root = root.select(
        F.lit(ROOT).alias("node"),
        F.lit(b"\xff" * 16).alias("parent"),
        F.lit(None).cast("binary").alias("shard"),
        "conv_id",
        zero.alias("depth"),
        "n_convs",
        zero.alias("words"),
        *none,
    )
    from_shards = (
        low.where("node = shard")
        .groupBy(F.col("parent").alias("_above"))
        .agg(
            F.count(F.lit(1)).alias("_n_children"),
            F.sum("n_leaves").alias("_n_leaves"),
            F.sum("saved_tokens").alias("_saved_tokens"),
        )
    )
    crown = nodes.where("shard IS NULL").union(root)
    crown = crown.join(from_shards, F.col("node") == F.col("_above"), "left").select(
        *[c for c in crown.columns if c not in _COUNTS],
        *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in _COUNTS],
    )
    high = stored(crown.coalesce(1).mapInArrow(_add_up_all, summed), "trie-top")
    above = high.select(F.col("node").alias("_above"), F.col("conv_id").alias("_parent"))
    low = low.join(F.broadcast(above), F.col("parent") == F.col("_above"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent")
    )
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", *_COUNTS]
    every = low.select("node", *result).union(high.select("node", *result))
    ends = _ends(steps, ids).withColumnRenamed("node", "_end")
    empty = F.lit(sha256(b"").hexdigest())
    return every.join(ends, F.col("node") == F.col("_end"), "left").select(
        *result, F.coalesce("ends_sha256", empty).alias("ends_sha256")
    )


def _add_up_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole crown at once; it has at most ``CROWN_NODES`` nodes and the root."""
    held = [b for b in batches if b.num_rows]
    if held:
        yield from add_up(pa.Table.from_batches(held)).to_batches()


def _ends(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Digests of the ids that end at each node.

    Ids are first joined into one text per range of 65,536 ids, so that a node where very many
    conversations end is mostly put together in parallel.
    """
    last = steps.where("below = 0").select("node", "conv_id")
    silent = ids.join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = last.union(silent.select(F.lit(ROOT), "conv_id"))
    joined = ends.groupBy("node", F.shiftright("conv_id", 16).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return (
        joined.repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node", "ids")
        .mapInArrow(_end_digests, "node binary, ends_sha256 string")
    )
