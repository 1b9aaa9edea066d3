"""Benchmark passages in documents, also with small edits, by embedding and hashing.

Edit distance is hard to hash; Hamming distance is easy. A random walk maps one to the
other: it reads a text from left to right and writes its current character at every step,
and a random bit that depends on the step and the character says whether it moves on. Two
texts with few edits between them soon walk in step again and differ in few outputs.

Every word start of every document opens a window that is embedded, and so does every
character of text without spaces. So are several segments of every benchmark item, one after
another, so that edits in one leave the others intact. A hash of a few sampled outputs is
compared with the items' hashes, several times with other samples and other walks, as many as
``RECALL`` takes. A match places the item against an item-sized window of the document, where
the exact edit distance decides.

Items are compared in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import without_documents
from stationwx.llm.words import mix, text_slices

STEPS = 48
SAMPLES = 4
SAMPLED = 16
LONG_RUN = 40
SLICE_BYTES = 1 << 20
BLOCK_ITEMS = 20_000
MAX_EDITS = 0.2

#: Share of short items (80 to 170 bytes) with ``MAX_EDITS`` random edits that one walk finds, as
#: measured, and the share that all walks together are to find. Longer items are found more often.
WALK_RECALL = 0.483
RECALL = 0.99
WALKS = math.ceil(math.log(1 - RECALL) / math.log(1 - WALK_RECALL))

_SPACE = 0x20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[list(range(0x09, 0x0E))] = _SPACE
_FOLD[ord("A") : ord("Z") + 1] += 32


def _walks() -> tuple[np.ndarray, np.ndarray]:
    """What makes each walk's bit for every step, and which steps each of its hashes samples.

    The bit is the highest of ``byte * factor + term``, which is much faster than a table.
    """
    random = np.random.default_rng(20)
    bits = np.stack([random.integers(0, 128, (WALKS, STEPS)) * 2 + 1, random.integers(0, 256, (WALKS, STEPS))], 2)
    picked = [np.isin(range(STEPS), random.choice(STEPS, SAMPLED, False)) for _ in range(WALKS * SAMPLES)]
    return bits.astype(np.uint8), np.stack(picked).reshape(WALKS, SAMPLES, STEPS)


BITS, PICKED = _walks()


def embedded_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per walk and sample (rows) from each start (columns); ``data`` is padded."""
    hashes = np.zeros((WALKS, SAMPLES, len(starts)), np.uint32)
    for bits, picked, row in zip(BITS, PICKED, hashes):
        at = starts.astype(np.int64)
        for step in range(int(np.flatnonzero(picked.any(axis=0))[-1]) + 1):
            char = data.take(at, mode="wrap")
            wide = char.astype(np.uint32)
            for sample in np.flatnonzero(picked[:, step]):
                row[sample] *= np.uint32(0x01000193)
                row[sample] += wide
            at += (char * bits[step, 0] + bits[step, 1]) >> np.uint8(7)
    return hashes.reshape(WALKS * SAMPLES, len(starts))


def fold(text: str) -> bytes:
    """A text's bytes with A-Z lower-cased and runs of white space made one space."""
    return b" ".join(_FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes().split())


def edit_distance_within(item: bytes, window: bytes) -> int:
    """Fewest edits between ``item`` and any part of ``window``, by bit-parallel columns."""
    masks: dict[int, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score
    for char in window:
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        best = min(best, score)
    return best


def least_edits(items: list[bytes], data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each item, a lower bound of its edits anywhere in ``data[low:high]``, for all at once.

    It adds up the fewest edits of the item's blocks of 64 bytes, each wherever it fits best.
    One integer holds a block's column of the distance table, as in ``edit_distance_within``.
    """
    blocks, owner = [], []
    for number, item in enumerate(items):
        for start in range(0, len(item), 64):
            blocks.append(np.frombuffer(item[start : start + 64], np.uint8))
            owner.append(number)
    if not blocks:
        return np.zeros(len(items), np.int64)
    owner, sizes = np.array(owner), np.array([len(b) for b in blocks])
    # The longest windows come first, so that those still going are always the first ones.
    order = np.argsort((low - high)[owner], kind="stable")
    blocks, owner, sizes = [blocks[i] for i in order], owner[order], sizes[order]
    masks = np.zeros((len(blocks), 256), np.uint64)
    for row, block in zip(masks, blocks):
        np.bitwise_or.at(row, block, np.uint64(1) << np.arange(len(block), dtype=np.uint64))
    one, which = np.uint64(1), np.arange(len(blocks)) * 256
    masks, top = masks.ravel(), (sizes - 1).astype(np.uint64)
    plus, minus = np.full(len(blocks), ~np.uint64(0)), np.zeros(len(blocks), np.uint64)
    score, best, at = sizes.copy(), sizes.copy(), low[owner]
    widths = (high - low)[owner]
    for step in range(int(widths[0])):
        if widths[len(plus) - 1] <= step:
            going = int(np.searchsorted(-widths, -step))
            plus, minus, which, top, at = (x[:going] for x in (plus, minus, which, top, at))
        equal = masks.take(which + data.take(at + step))
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus), plus & across
        now = score[: len(plus)]
        now += ((up >> top) & one).view(np.int64)
        now -= ((down >> top) & one).view(np.int64)
        np.minimum(best[: len(plus)], now, out=best[: len(plus)])
        up, down, along = up << one, down << one, equal | minus
        plus, minus = down | ~(along | up), up & along
    return np.bincount(owner, best, len(items)).astype(np.int64)


class ItemIndex:
    """Hashes of the items' segments, with the item and the segment's place in it."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, fold(t)) for i, t in items]
        data, starts, owners = [], [], []
        at = 0
        for number, (_, text) in enumerate(self.items):
            segments = _window_starts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            starts.append(at + segments)
            owners.append(np.column_stack([np.full(len(segments), number), segments]))
            data.append(text + b" " * STEPS)
            at += len(data[-1])
        buffer = np.frombuffer(b"".join(data), np.uint8)
        self.tables = []
        for row in embedded_hashes(buffer, np.concatenate(starts)):
            order = np.argsort(row, kind="stable")
            present = np.zeros(1 << 20, bool)
            present[row >> np.uint32(12)] = True
            self.tables.append((row[order], order, present))
        self.owners = np.concatenate(owners)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of window, item and place wherever a window shares a hash with an item's segment."""
        found = [np.zeros((0, 3), np.int64)]
        for row, (known, order, present) in zip(hashes, self.tables):
            likely = np.flatnonzero(present[row >> np.uint32(12)])
            low = np.searchsorted(known, row[likely], "left")
            counts = np.searchsorted(known, row[likely], "right") - low
            at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            found.append(np.column_stack([np.repeat(likely, counts), self.owners[order[at]]]))
        return np.concatenate(found)


def _single_spaced(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as ``fold`` writes them, their offsets, and where each byte left stood in ``raw``.

    A text may keep one space at either end.
    """
    data = _FOLD[raw]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    before = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], before[offsets], np.flatnonzero(kept)


def _window_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start, and every character of runs of more than ``LONG_RUN`` bytes without a space."""
    inner = data != _SPACE
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1] | cut[1:-1]
    last[:-1] &= ~inner[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    long = lengths > LONG_RUN
    if not long.any():
        return starts
    lengths = lengths[long]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    places = np.repeat(starts[long], lengths) + within
    return np.union1d(starts, places[data[places] & 0xC0 != 0x80])


def _search(index: ItemIndex, text: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item_id, start, edits)`` of every item found in a column of texts, once per row."""
    for row, raw, raw_offsets in text_slices(text, SLICE_BYTES):
        if not len(raw):
            continue
        data, offsets, places = _single_spaced(raw, raw_offsets)
        starts = _window_starts(data, offsets)
        data = np.concatenate([data, np.full(STEPS, _SPACE, np.uint8)])
        owner = np.searchsorted(offsets, starts, "right") - 1
        window, number, place = index.candidates(embedded_hashes(data, starts)).T
        placed = np.column_stack([owner[window], number, starts[window] - place])
        placed, votes = np.unique(placed, axis=0, return_counts=True)
        placed = placed[np.argsort(-votes, kind="stable")]
        tries = {}
        for doc, number, first in placed.tolist():
            slack = int(MAX_EDITS * len(index.items[number][1])) + 1
            tries.setdefault((doc, number, first // slack), (first, slack))
        lengths = np.array([len(index.items[n][1]) for _, n, _ in tries], np.int64)
        docs = np.array([d for d, _, _ in tries], np.int64)
        firsts, slacks = np.array(list(tries.values()), np.int64).reshape(-1, 2).T
        lows = np.maximum(offsets[docs], firsts - 2 * slacks)
        highs = np.minimum(offsets[docs + 1], firsts + lengths + 2 * slacks)
        bounds = least_edits([index.items[n][1] for _, n, _ in tries], data, lows, highs)
        found = set()
        for at, (doc, number, _) in enumerate(tries):
            item_id, item = index.items[number]
            if (doc, number) in found or bounds[at] > MAX_EDITS * len(item):
                continue
            edits = edit_distance_within(item, data[lows[at] : highs[at]].tobytes())
            if edits <= MAX_EDITS * len(item):
                found.add((doc, number))
                start = int(places[max(int(firsts[at]), int(offsets[doc]))] - raw_offsets[doc])
                yield row + doc, item_id, start, edits


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents with at most ``MAX_EDITS`` edits per character.

    Returns one row per document row and item: ``doc_id``, ``item_id``, ``start`` (roughly the
    byte where the item begins) and ``edits``. Case and white space do not count. Null and
    empty texts, of items too, match nothing. Items are read ``BLOCK_ITEMS`` at a time, and the
    documents are scanned once per block.
    """
    items = benchmark.where("item_id IS NOT NULL AND length(trim(text)) > 0").select("item_id", "text")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    context = docs.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(int(r["item_id"]), r["text"]) for r in part.collect() if r["text"].split()]
        shared = context.broadcast(rows)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value) if shared.value else None
            for batch in batches:
                hits = list(_search(index, batch.column(1))) if index else []
                if hits:
                    row, item, start, edits = (pa.array(c, pa.int64()) for c in zip(*hits))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), item, start, edits],
                        ["doc_id", "item_id", "start", "edits"],
                    )

        hits = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id bigint, item_id bigint, start bigint, edits bigint"
        )
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, columns unchanged."""
    return without_documents(docs, find_benchmark_items(docs, benchmark).select("doc_id"))
