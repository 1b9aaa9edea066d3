"""A table of token ids at the vocabulary's own bit width, in document order.

Training jobs read token ids again and again, so they are stored at the fewest bits that hold
every id of the vocabulary. A row of the table is a block: whole documents, at least
``BLOCK_IDS`` ids together unless the part ends, as one run of bits. The block names its
documents and where each starts, so a reader takes one document out of a block with numpy and
never scans the ids before it. Blocks carry their range of document ids, and as they are
written in that order, Parquet skips all blocks that a range doesn't touch.

| Column | Meaning |
| --- | --- |
| ``part``, ``block`` | Place in the table; ascending pairs hold ascending documents |
| ``first_doc``, ``last_doc`` | Smallest and largest document id of the block |
| ``bits`` | Bits of each id |
| ``doc_ids``, ``offsets`` | Its documents, and where each starts; one more offset than documents |
| ``before``, ``n_ids`` | Ids before the block in its part, and in the block |
| ``packed`` | The ids, lowest bit first |
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationwx.llm.token_ids import encode_column, word_table

BLOCK_IDS = 1 << 16
_STEP = 1 << 16

BLOCK_SCHEMA = (
    "part int, block int, first_doc bigint, last_doc bigint, bits int,"
    " doc_ids array<bigint>, offsets array<bigint>, before bigint, n_ids bigint, packed binary"
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first; the last byte is filled with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    places = np.arange(bits, dtype=np.uint32)
    parts = []
    for start in range(0, len(ids), _STEP):  # whole bytes, as the step is a multiple of eight
        wide = ids[start : start + _STEP].astype(np.uint32)[:, None] >> places & 1
        parts.append(np.packbits(wide.astype(np.uint8), bitorder="little").tobytes())
    return b"".join(parts)


def unpack_bits(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end - 1`` of a packed run as 32-bit integers, reading only their bytes."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(packed, f"<u{width}", end - start, start * width).astype("<u4")
    out = np.zeros(end - start, "<u4")
    places = np.arange(bits, dtype=np.uint32)
    for at in range(start, end, _STEP):
        stop = min(at + _STEP, end)
        first = at * bits // 8
        data = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
        skip = at * bits - first * 8
        wide = np.unpackbits(data, bitorder="little")[skip : skip + (stop - at) * bits]
        out[at - start : stop - start] = (wide.reshape(-1, bits).astype(np.uint32) << places).sum(1)
    return out


def id_bits(tokenizer_file: str, end_id: int) -> int:
    """The fewest bits that hold every id of the vocabulary and ``end_id``."""
    largest = max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id, 1)
    return largest.bit_length()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all texts to ``path`` in ascending order of document ids.

    Each document ends with ``end_id``, so a null or empty text holds that id alone. Rows that
    repeat an id follow each other; those without an id come first. Other columns are ignored,
    and an empty table gives an empty file set. Documents are dealt by ranges of ids, which
    Spark draws from a sample, and a task holds one block and one batch of texts at a time.
    """
    bits = id_bits(tokenizer_file, end_id)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = word_table(tokenizer_file)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held_docs, held_ids, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            named = [d for d in held_docs if d is not None]
            row = {
                "part": part,
                "block": number,
                "first_doc": min(named, default=None),
                "last_doc": max(named, default=None),
                "bits": bits,
                "doc_ids": held_docs,
                "offsets": [0, *np.cumsum(lengths).tolist()],
                "before": before,
                "n_ids": size,
                "packed": pack_bits(np.concatenate(held_ids), bits),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids, offsets in encode_column(batch.column(1), table, end_id):
                for i in range(len(offsets) - 1):
                    held_docs.append(doc_ids[row + i])
                    held_ids.append(ids[offsets[i] : offsets[i + 1]])
                    lengths.append(int(offsets[i + 1] - offsets[i]))
                    size += lengths[-1]
                    if size >= BLOCK_IDS:
                        yield block()
                        number, before = number + 1, before + size
                        held_docs, held_ids, lengths, size = [], [], [], 0
        if held_docs:
            yield block()

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    # The packed ids hardly shrink further, and small row groups keep the writer's memory low.
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("parquet.block.size", 16 << 20).parquet(path)


_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("before", pa.int64()),
        ("n_ids", pa.int64()),
        ("packed", pa.binary()),
    ]
)


def read_tokens(
    spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None
) -> DataFrame:
    """The documents of a token table, or those with ids from ``first_doc`` to ``last_doc``.

    Returns ``doc_id``, ``start`` (ids of all documents before it in the whole table),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit). A bound leaves out blocks by
    their statistics and documents without an id.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writing task, so a broadcast of this table is always small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_start"))
    wanted = F.lit(True)
    if first_doc is not None:
        wanted &= F.col("last_doc") >= first_doc
    if last_doc is not None:
        wanted &= F.col("first_doc") <= last_doc

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, offsets, bits, packed, start = (c[i].as_py() for c in batch.columns)
                chosen = [
                    (d, a, b)
                    for d, a, b in zip(doc_ids, offsets, offsets[1:])
                    if (first_doc is None or (d is not None and d >= first_doc))
                    and (last_doc is None or (d is not None and d <= last_doc))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for d, _, _ in chosen], pa.int64()),
                        pa.array([start + a for _, a, _ in chosen], pa.int64()),
                        pa.array([b - a for _, a, b in chosen], pa.int64()),
                        pa.array([unpack_bits(packed, bits, a, b).tobytes() for _, a, b in chosen], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    located = blocks.where(wanted).join(F.broadcast(parts), "part")
    start = (F.col("_start") + F.col("before")).alias("start")
    return located.select("doc_ids", "offsets", "bits", "packed", start).mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
