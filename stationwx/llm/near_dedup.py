"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

Each document is the set of its distinct word shingles. A sketch of ``BANDS * ROWS``
coordinates is filled in rounds: round ``i`` hashes every shingle to one coordinate and
keeps the smallest value there, with values of later rounds above those of earlier ones;
from round ``t`` on, round ``t + j`` aims all shingles at coordinate ``j``, so every
coordinate is certain to fill. Two sketches agree in a coordinate with the probability
of the sets' Jaccard similarity, as with independent minima, but at the cost of about
one hash per shingle. Sets that agree on a whole band share a bucket.

Equal sets are merged first. Within a bucket every set is then compared with one hub, and
linked sets become components. Only buckets that still mix components are compared in
full, block by block inside tasks, which return real links and no candidate pairs. Every
link is confirmed on the full sets.

With 30 bands of 5 rows, a pair at similarity 0.8 shares no bucket with probability
7e-6, and more similar pairs with less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import runs, small_side, stored, without_documents
from stationwx.llm.components import connected_components
from stationwx.llm.words import combine, hash_words, mix, text_slices

BANDS = 30
ROWS = 5
BLOCK_ROWS = 1000

_EMPTY = np.uint64(2**64 - 1)
_ROUND_STEP = 0x632BE59BD9B4E019


def shingle_sets(text: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, in runs of rows.

    A text with fewer than ``words`` words has its whole sequence as its only shingle; one
    without words has none.
    """
    for row, data, offsets in text_slices(text):
        hashes, bounds = hash_words(data, offsets)
        shingles = combine(hashes, words)
        sets = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                sets.append(np.unique(shingles[start : end - words + 1]))
            elif end > start:
                whole = combine(hashes[start:end], end - start)
                sets.append(mix(whole + np.uint64(end - start)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield row, sets


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set leaves its row unfilled."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full(len(sets) * size, _EMPTY)
    for i in range(2 * size):
        h = mix(values + np.uint64((i + 1) * _ROUND_STEP % 2**64))
        if i < size:
            at = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            at = i - size
        rank = ((h << np.uint64(32)) | (h >> np.uint64(32))) >> np.uint64(10)
        np.minimum.at(out, owner * size + at, (np.uint64(i) << np.uint64(54)) | rank)
        open_sets = (out.reshape(-1, size) == _EMPTY).any(axis=1)[owner]
        if not open_sets.any():
            break
        values, owner = values[open_sets], owner[open_sets]
    return out.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key per band, different for equal coordinates of different bands."""
    parts = sketches.reshape(len(sketches), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return keys


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _sketch_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), words):
                keys = band_keys(sketch(sets, bands * rows), bands, rows)
                once = [int(s.sum(dtype=np.uint64)) for s in sets]
                twice = [int(mix(s).sum(dtype=np.uint64)) for s in sets]
                ids = [a.to_bytes(8, "little") + b.to_bytes(8, "little") for a, b in zip(once, twice)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ids, pa.binary()),
                        _lists(list(keys)),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return docs.mapInArrow(
        sketch_batches, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``rep`` and ``shingles`` of the documents named in ``wanted`` (``rep``)."""

    def set_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), _lists(sets)], ["rep", "shingles"]
                )

    named = docs.join(small_side(wanted), docs["doc_id"] == wanted["rep"], "left_semi")
    return named.mapInArrow(set_batches, "rep bigint, shingles array<bigint>")


def _linked(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _links_in_buckets(rows: DataFrame, percent: int) -> DataFrame:
    """Links between different components within each block pair of a bucket.

    A pair that shares several buckets is compared only in that of its first shared band.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["bucket", "low", "high"]):
            if group.num_rows < 2:
                continue
            rep = group["rep"].to_numpy()
            component = group["component"].to_numpy().copy()
            block = group["block"].to_numpy()
            size = group["n_shingles"].to_numpy()
            bands = np.stack(group["bands"].to_numpy())
            lists = group["shingles"].combine_chunks()
            values, cuts = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            bucket = group["bucket"][0].as_py()
            across = group["low"][0].as_py() != group["high"][0].as_py()
            found = []
            for i in range(len(rep) - 1):
                rest = slice(i + 1, None)
                fit = component[rest] != component[i]
                fit &= 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
                if across:
                    fit &= block[rest] != block[i]
                others = np.flatnonzero(fit) + i + 1
                if not len(others):
                    continue
                first = np.argmax(bands[others] == bands[i], axis=1)
                others = others[bands[others, first] == bucket]
                own = values[cuts[i] : cuts[i + 1]]
                for j in others.tolist():
                    if component[j] == component[i]:
                        continue
                    other = values[cuts[j] : cuts[j + 1]]
                    at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                    if _linked(int((own[at] == other).sum()), len(own), len(other), percent):
                        found.append((rep[i], rep[j]))
                        component[component == component[j]] = component[i]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keys = ["bucket", "low", "high"]
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document with ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id it reaches over links, itself included) and ``kept``
    (whether it is that document). Null and empty texts have an empty set and are linked
    with nothing. Rows that repeat an id with the same text count as one document each and
    share the component. Other columns of ``docs`` are ignored. Ids are integers; rows
    without one are returned in a component of their own with a null id.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = stored(_sketch_documents(docs, words, bands, rows), "near-sketches")
    sets = stored(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("rep")),
        "near-sets",
    )
    members = sketched.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("rep"), "set_id", "bands")
    chosen = sets.join(members, ["set_id", "rep"]).dropDuplicates(["rep"])
    entries = chosen.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (
        entries.groupBy("bucket")
        .agg(
            F.min(F.struct(F.xxhash64("bucket", "rep").alias("h"), "rep", "n_shingles")).alias("hub"),
            F.count("*").alias("bucket_rows"),
        )
        .where("bucket_rows > 1")
    )
    shared = stored(
        entries.join(hubs, "bucket").select(
            "bucket",
            "rep",
            "n_shingles",
            "bucket_rows",
            F.col("hub.rep").alias("hub"),
            F.col("hub.n_shingles").alias("hub_shingles"),
        ),
        "near-buckets",
    )
    full = stored(
        _full_sets(docs, stored(shared.select("rep").distinct(), "near-candidates"), words)
        .dropDuplicates(["rep"]),
        "near-full-sets",
    )
    hub_links = stored(_hub_links(shared, full, percent), "near-links")
    parts = stored(connected_components(hub_links), "near-components")

    labelled = shared.join(parts, shared["rep"] == parts["node"], "left").select(
        shared["*"], F.coalesce("component", "rep").alias("component")
    )
    mixed = (
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("bucket")
    )
    blocks = F.ceil(F.col("bucket_rows") / BLOCK_ROWS).cast("int")
    open_rows = (
        labelled.join(mixed, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "rep",
            "component",
            "n_shingles",
        )
    )
    bands_of = chosen.select("rep", "bands")
    links = stored(_links_in_buckets(open_rows.join(bands_of, "rep").join(full, "rep"), percent), "near-links")
    final = stored(connected_components(hub_links.union(links)), "near-components")

    grouped = sets.join(final, sets["rep"] == final["node"], "left").select(
        "set_id", F.coalesce("component", "rep").alias("component_id")
    )
    return sketched.join(grouped, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _hub_links(shared: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the sets of each bucket and the bucket's hub."""
    pairs = (
        shared.where(
            (F.col("rep") != F.col("hub"))
            & (
                100 * F.least("n_shingles", "hub_shingles")
                >= percent * F.greatest("n_shingles", "hub_shingles")
            )
        )
        .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b"))
        .distinct()
    )
    a = full.toDF("a", "a_set")
    b = full.toDF("b", "b_set")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * union).select("a", "b")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, columns unchanged."""
    groups = near_duplicates(docs, id_col, text_col)
    return without_documents(docs, groups.where("NOT kept").select("doc_id"), id_col)
