"""Packing token sequences into fixed windows by non-negative least squares.

Documents longer than the window give whole windows and one remainder. The remainders'
length histogram decides how often each shallow combination of lengths (up to three that
fill a window together) is used: non-negative least squares finds repeat counts that
reproduce the histogram, and rounding down makes them feasible. Remainders that no
combination claims, short ones mostly, are packed greedily: each goes on where the last
ended, and one that does not fit is cut at the window's end.

Only the histogram, whose size is fixed, and the chosen combinations pass through the
driver. Pieces find their places by their running number among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.common import running_totals, stored
from stationwx.llm.token_ids import id_type, tokenize

WINDOW = 2048
CLASSES = 256


def combinations(classes: int) -> np.ndarray:
    """All ways to write ``classes`` as a sum of one to three sizes from 1 to ``classes``.

    One row each, sizes ascending, padded with zeros in front.
    """
    rows = [(0, 0, classes)]
    rows += [(0, a, classes - a) for a in range(1, classes // 2 + 1)]
    rows += [
        (a, b, classes - a - b)
        for a in range(1, classes // 3 + 1)
        for b in range(a, (classes - a) // 2 + 1)
    ]
    return np.array(rows)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """``x >= 0`` that minimises ``|a @ x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    scale = max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance * scale:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            old = x[columns]
            falling = solved <= 0
            step = np.min(old[falling] / np.maximum(old[falling] - solved[falling], 1e-300))
            x[columns] = old + step * (solved - old)
            gone = columns[(x[columns] <= tolerance * scale) & falling]
            x[gone] = 0
            active[gone if len(gone) else columns[falling]] = False
            if not active.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces, from the number of pieces in each length class ``1..len(histogram)``.

    Each place is ``(length_class, first, end, first_window, per_window, slot)``: the pieces
    numbered ``first`` to ``end - 1`` of that class fill windows from ``first_window`` on,
    ``per_window`` in each, behind ``slot`` pieces of smaller classes.
    """
    classes = len(histogram)
    ways = combinations(classes)
    matrix = np.zeros((classes + 1, len(ways)))
    for column in ways.T:
        np.add.at(matrix, (column, np.arange(len(ways))), 1)
    repeats = np.floor(non_negative_least_squares(matrix[1:], histogram.astype(float)) + 1e-6)
    left = np.concatenate([[0], histogram]).astype(np.int64)
    used = np.zeros(classes + 1, np.int64)
    places, window = [], 0
    for way in np.argsort(-repeats, kind="stable"):
        sizes, counts = np.unique(ways[way][ways[way] > 0], return_counts=True)
        times = int(min(repeats[way], *(left[sizes] // counts)))
        if times <= 0:
            continue
        slot = 0
        for size, count in zip(sizes.tolist(), counts.tolist()):
            first = int(used[size])
            places.append((size, first, first + times * count, window, count, slot))
            used[size] += times * count
            left[size] -= times * count
            slot += count
        window += times
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document's token ids into pieces and give each piece a place in a window.

    Returns per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian
    unsigned 32-bit). Each document ends with ``end_id``, so null and empty texts give one
    piece of one id. Rows that repeat an id are packed each on their own. Other columns are
    ignored. ``window`` must be a multiple of ``CLASSES``.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    dtype = id_type(tokenizer_file)
    tokens = stored(tokenize(docs, tokenizer_file, end_id), "pack-tokens")
    unit = window // CLASSES
    rows = stored(
        tokens.select(
            "row_id",
            F.floor(F.col("n_tokens") / window).alias("full"),
            (F.col("n_tokens") % window).alias("rest"),
            F.ceil((F.col("n_tokens") % window) / unit).cast("int").alias("length_class"),
        ),
        "pack-lengths",
    )
    counts = dict(rows.where("rest > 0").groupBy("length_class").count().collect())
    places = plan_windows(np.array([counts.get(c, 0) for c in range(1, CLASSES + 1)]))
    planned_windows = max((p[3] + (p[2] - p[1]) // p[4] for p in places), default=0)
    table = docs.sparkSession.createDataFrame(
        places,
        "place_class int, first bigint, end bigint, first_window bigint, per_window bigint, slot int",
    )

    numbered = running_totals(
        rows.where("rest > 0"), ["length_class"], "row_id", F.lit(1), "number"
    )
    placed = stored(
        numbered.join(
            F.broadcast(table),
            (F.col("length_class") == F.col("place_class"))
            & (F.col("number") >= F.col("first"))
            & (F.col("number") < F.col("end")),
            "left",
        ),
        "pack-places",
    )
    at = F.col("number") - F.col("first")
    in_window = (
        Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("full") * window
    planned = (
        placed.where("place_class IS NOT NULL")
        .withColumn("sequence_id", F.col("first_window") + F.floor(at / F.col("per_window")))
        .withColumn("slot", F.col("slot") + at % F.col("per_window"))
        .select(
            "row_id",
            start.alias("start"),
            F.col("rest").alias("length"),
            "sequence_id",
            F.coalesce(F.sum("rest").over(in_window), F.lit(0)).alias("offset"),
        )
    )

    left_over = stored(
        placed.where("place_class IS NULL").select("row_id", "full", "rest"), "pack-rest"
    )
    stream = running_totals(left_over.withColumn("_all", F.lit(0)), ["_all"], "row_id", F.col("rest"), "at")
    last = F.floor((F.col("at") + F.col("rest") - 1) / window)
    cut_start = F.greatest(F.col("at"), F.col("w") * window)
    cut_end = F.least(F.col("at") + F.col("rest"), (F.col("w") + 1) * window)
    greedy = stream.withColumn("w", F.explode(F.sequence(F.floor(F.col("at") / window), last))).select(
        "row_id",
        (start + cut_start - F.col("at")).alias("start"),
        (cut_end - cut_start).alias("length"),
        (F.col("w") + planned_windows).alias("sequence_id"),
        (cut_start - F.col("w") * window).alias("offset"),
    )
    greedy_tokens = left_over.agg(F.sum("rest")).first()[0] or 0
    first_full = planned_windows + -(-greedy_tokens // window)
    long_rows = stored(rows.where("full > 0").select("row_id", "full"), "pack-full").withColumn(
        "_all", F.lit(0)
    )
    full = running_totals(long_rows, ["_all"], "row_id", F.col("full"), "before").select(
        "row_id", "before", F.explode(F.sequence(F.lit(0), F.col("full") - 1)).alias("k")
    )
    whole = full.select(
        "row_id",
        (F.col("k") * window).alias("start"),
        F.lit(window).cast("bigint").alias("length"),
        (F.col("before") + F.col("k") + first_full).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    pieces = planned.union(greedy).union(whole).groupBy("row_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )
    return _cut_pieces(tokens.join(pieces, "row_id"), dtype)


def _cut_pieces(docs: DataFrame, dtype: str) -> DataFrame:
    """One row per piece with its own ids; a document's list of pieces grows with its length only."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(begin, 500).columns]
                out, ids = [], []
                for doc_id, n_tokens, packed, pieces in zip(*columns):
                    wide = np.frombuffer(packed, dtype).astype("<u4")
                    for p in pieces:
                        ids.append(wide[p["start"] : p["start"] + p["length"]].tobytes())
                        out.append(
                            (doc_id, p["start"], p["length"], n_tokens, p["sequence_id"], p["offset"])
                        )
                arrays = [pa.array(c, pa.int64()) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(ids, pa.binary())], [*names, "ids"])

    return docs.select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(
        cut,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
        " offset bigint, ids binary",
    )
