"""Token ids of whole batches of text, with one tokenizer call per distinct word.

It suits tokenizers that never join text across white space and always part a letter from
a mark behind it. Texts are cut there with numpy, and only words not seen before reach the
tokenizer, many in one call. Everything else is array look-ups.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stationwx.llm.words import IS_SPACE, hash_spans, text_slices

TABLE_WORDS = 2_000_000
SLICE_BYTES = 1 << 21
CALL_WORDS = 1000
HASHED_BYTES = 64

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(b".,;:!?&%$#*")] = True


def id_type(tokenizer_file: str) -> str:
    """The smallest of two unsigned integer types that holds every id of the vocabulary."""
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


class WordTable:
    """Token ids of the words seen so far, found by the words' 64-bit hashes.

    The table starts anew when it holds ``TABLE_WORDS`` words, so its memory is bounded.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype(id_type(tokenizer_file))
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new words, given by ascending hashes."""
        ids, lengths = [self.ids], []
        for i in range(0, len(words), CALL_WORDS):
            some = words[i : i + CALL_WORDS]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in some])
            places = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(encoded.ids, self.dtype))
            lengths.append(np.bincount(np.searchsorted(ends, places, "right"), minlength=len(some)))
        new = np.concatenate(lengths)
        starts = len(self.ids) + np.cumsum(new) - new
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, new)
        self.ids = np.concatenate(ids)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        return at, known

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids before each text."""
        starts, ends = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64)
        hashes = hash_spans(data, starts, ends)
        for i in np.flatnonzero(ends - starts > HASHED_BYTES):
            digest = blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = self._find(distinct)[1]
        if not known.all():
            if len(self.hashes) + np.count_nonzero(~known) > TABLE_WORDS:
                self._clear()
                known[:] = False
            new = first[~known]
            spans = zip(starts[new].tolist(), ends[new].tolist())
            text = data.tobytes()
            self._learn(distinct[~known], [text[a:b].decode() for a, b in spans])
        at = self._find(distinct)[0]
        lengths = self.lengths[at][which]
        before = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=before[1:])
        source = np.repeat(self.starts[at][which] - before[:-1], lengths) + np.arange(before[-1])
        return self.ids[source], before[np.searchsorted(starts, offsets)]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces between white space, ends of texts, and letters before marks."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:-1] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    start, end = ~space, ~space
    start[1:] &= space[:-1] | cut[1:-1]
    end[:-1] &= space[1:] | cut[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


@cache
def word_table(tokenizer_file: str) -> WordTable:
    """The worker's table of words, which its tasks share."""
    return WordTable(tokenizer_file)


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut one long text at white space into parts of about ``SLICE_BYTES``."""
    start = 0
    while len(data) - start > SLICE_BYTES:
        spaces = np.flatnonzero(IS_SPACE[data[start : start + SLICE_BYTES]])
        if not len(spaces):
            spaces = np.flatnonzero(IS_SPACE[data[start:]])[:1]
        if not len(spaces):
            break
        yield data[start : start + spaces[-1] + 1]
        start += int(spaces[-1]) + 1
    yield data[start:]


def encode_column(column: pa.Array, table: WordTable, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of a string column with ``end_id`` after each text; null counts as empty.

    Yields runs of rows: the first row's number, the ids, and the offset of each row's ids.
    """
    for row, data, offsets in text_slices(column, SLICE_BYTES):
        if len(offsets) == 2 and len(data) > SLICE_BYTES:
            parts = [table.encode(p, np.array([0, len(p)])) for p in _parts(data)]
            ids = np.concatenate([p[0] for p in parts])
            before = np.array([0, len(ids)])
        else:
            ids, before = table.encode(data, offsets)
        ends = before[1:]
        yield row, np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``row_id``, ``doc_id``, ``n_tokens`` and ``ids`` of every text of ``(doc_id, text)``.

    ``ids`` holds little-endian unsigned integers of two bytes, or of four if the vocabulary
    needs them, and ends with ``end_id``. ``row_id`` is unique; store the result before using
    it, as a repeated task may number its rows anew.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = word_table(tokenizer_file)
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, ids, offsets in encode_column(batch.column(1), table, end_id):
                n = len(offsets) - 1
                width = table.dtype.itemsize
                packed = pa.Array.from_buffers(
                    pa.binary(),
                    n,
                    [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(ids)],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row_id, row_id + n)),
                        batch.column(0).slice(row, n),
                        pa.array(np.diff(offsets)),
                        packed,
                    ],
                    ["row_id", "doc_id", "n_tokens", "ids"],
                )
                row_id += n

    return docs.mapInArrow(encode, "row_id bigint, doc_id bigint, n_tokens bigint, ids binary")
