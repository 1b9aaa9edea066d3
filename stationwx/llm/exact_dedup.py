"""Exact duplicates by their full text, held in compressed radix tries.

White space is deleted from every text, and texts are equal when the remaining bytes
are. Each scan task first merges its own copies in a trie, so a text that fills a third of
the table leaves a task once. The distinct texts then meet by length and content hash, and
a second trie compares them byte for byte. A terminal node keeps the row that stays: the
one with the most characters before white space was deleted, then the smallest id.

Memory is bounded in both steps: a trie over its limit gives up its largest subtree as
finished partial groups, which the second step merges, and there the sorted input
completes one hash after another, whose subtree is then emitted and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import stored, without_documents

WHITE_SPACE = b" \t\n\v\f\r"
#: Closes every key, so that none is a prefix of another; it cannot occur in a stripped text.
END = b"\n"
TRIE_BYTES = 48 << 20
EMIT_ROWS = 2000

_PARTIAL = (
    "local_group bigint, row_id bigint, doc_id bigint, text binary, content_hash bigint,"
    " text_bytes bigint, text_sha256 string, n_chars bigint, owner_row bigint, owner_id bigint,"
    " group_rows bigint"
)


class Terminal:
    """A distinct text's owner so far, its number of rows and the partial groups it unites."""

    __slots__ = ("groups", "key", "owner", "rows")

    def __init__(self, key: bytes):
        self.key = key
        self.owner: tuple | None = None
        self.rows = 0
        self.groups: list[int] = []

    def add(self, owner: tuple, rows: int) -> None:
        self.rows += rows
        if self.owner is None or owner < self.owner:
            self.owner = owner


class Trie:
    """A compressed radix trie over byte strings of which none is a prefix of another."""

    def __init__(self):
        self.children: dict[int, list] = {}
        self.sizes: dict[int, int] = {}

    def terminal(self, key: bytes) -> Terminal:
        """The terminal node of ``key``, made on first sight."""
        children, at = self.children, 0
        while True:
            node = children.get(key[at])
            if node is None:
                end = Terminal(key)
                children[key[at]] = [key[at:], None, end]
                self.sizes[key[0]] = self.sizes.get(key[0], 0) + len(key)
                return end
            label = node[0]
            if key.startswith(label, at):
                if node[1] is None:
                    return node[2]
                at += len(label)
                children = node[1]
                continue
            low, high = 1, min(len(label), len(key) - at)
            while low < high:
                middle = (low + high + 1) // 2
                if key.startswith(label[:middle], at):
                    low = middle
                else:
                    high = middle - 1
            rest = [label[low:], node[1], node[2]]
            node[:] = [label[:low], {label[low]: rest}, None]
            at += low
            children = node[1]

    def held_bytes(self) -> int:
        return sum(self.sizes.values())

    def take_largest(self) -> Iterator[Terminal]:
        """Remove the largest subtree below the root and yield its terminals."""
        first = max(self.sizes, key=self.sizes.__getitem__)
        del self.sizes[first]
        open_nodes = [self.children.pop(first)]
        while open_nodes:
            _, children, end = open_nodes.pop()
            if children is None:
                yield end
            else:
                open_nodes.extend(children.values())

    def take_all(self) -> Iterator[Terminal]:
        while self.children:
            yield from self.take_largest()


def _owner(n_chars: int, doc_id: int | None, row_id: int) -> tuple:
    """Sorts the row that stays first; rows without an id come after those with one."""
    return (-n_chars, doc_id is None, doc_id or 0, row_id)


def _merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slim row per input row, and one row with text per distinct text held."""
    schema = pa.schema(
        [(n, {"text": pa.binary(), "text_sha256": pa.string()}.get(n, pa.int64()))
         for n in (c.split()[0] for c in _PARTIAL.split(","))]
    )
    unique = TaskContext.get().partitionId() << 40
    trie, row_id = Trie(), unique

    def texts(ends: Iterator[Terminal]) -> Iterator[pa.RecordBatch]:
        rows = []
        for end in ends:
            minus_chars, no_id, doc_id, owner_row = end.owner
            digest, text = end.key[:32], end.key[32:-1]
            rows.append(
                {
                    "local_group": end.groups[0],
                    "text": text,
                    "content_hash": int.from_bytes(digest[:8], "big", signed=True),
                    "text_bytes": len(text),
                    "text_sha256": digest.hex(),
                    "n_chars": -minus_chars,
                    "owner_row": owner_row,
                    "owner_id": None if no_id else doc_id,
                    "group_rows": end.rows,
                }
            )
            if len(rows) == EMIT_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        ids = batch.column(0).to_pylist()
        column = batch.column(1).fill_null("")
        chars = pc.utf8_length(column).to_pylist()
        groups = []
        first_row = row_id
        for doc_id, text, n_chars in zip(ids, column.cast(pa.binary()), chars):
            content = text.as_py().translate(None, WHITE_SPACE)
            key = hashlib.sha256(content).digest() + content + END
            end = trie.terminal(key)
            if not end.groups:
                end.groups.append(row_id)
            end.add(_owner(n_chars, doc_id, row_id), 1)
            groups.append(end.groups[0])
            row_id += 1
            while trie.held_bytes() > TRIE_BYTES:
                yield from texts(trie.take_largest())
        empty = {f.name: pa.nulls(len(ids), f.type) for f in schema}
        yield pa.RecordBatch.from_pydict(
            empty
            | {
                "local_group": pa.array(groups, pa.int64()),
                "row_id": pa.array(range(first_row, row_id), pa.int64()),
                "doc_id": batch.column(0),
            },
            schema,
        )
    yield from texts(trie.take_all())


def _unite_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final owner and size for every partial group; input sorted by length and hash."""
    names = ["local_group", "keep_row", "keep_id", "group_size", "text_sha256"]
    types = [pa.int64()] * 4 + [pa.string()]
    trie, hashed = Trie(), None
    out: list[tuple] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()

    def finish() -> None:
        for end in trie.take_all():
            _, no_id, doc_id, row = end.owner
            digest = end.key[:64].decode()
            out.extend((g, row, None if no_id else doc_id, end.rows, digest) for g in end.groups)

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
        for group, text, head, size, digest, n_chars, owner_row, owner_id, rows in zip(*columns):
            if (size, head) != hashed:
                finish()
                hashed = (size, head)
                if len(out) >= EMIT_ROWS:
                    yield from flush()
            end = trie.terminal(digest.encode() + text + END)
            end.groups.append(group)
            end.add(_owner(n_chars, owner_id, owner_row), rows)
    finish()
    yield from flush()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after deleting white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space). Exactly
    one row of a group is kept, also when rows repeat an id. Null texts count as empty, and
    empty texts form one group. Ids are integers; a row without one stays only if no equal
    text of the same length has one. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    partial = stored(docs.mapInArrow(_merge_partition, _PARTIAL), "exact-partial")
    texts = partial.where("text IS NOT NULL").select(
        "local_group", "text", "content_hash", "text_bytes", "text_sha256", "n_chars",
        "owner_row", "owner_id", "group_rows",
    )
    keys = ["text_bytes", "content_hash"]
    groups = (
        texts.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            _unite_partition,
            "local_group bigint, keep_row bigint, keep_id bigint, group_size bigint, text_sha256 string",
        )
    )
    return (
        partial.where("row_id IS NOT NULL")
        .select("local_group", "row_id", "doc_id")
        .join(groups, "local_group")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("row_id") == F.col("keep_row")).alias("kept"),
            "text_sha256",
        )
    )


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that ``exact_duplicates`` drops, columns unchanged.

    Rows that repeat an id are one document here: they stay if any of them is kept.
    """
    found = exact_duplicates(docs, id_col, text_col)
    gone = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return without_documents(docs, gone.select("doc_id"), id_col)
