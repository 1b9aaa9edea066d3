"""Repeated passages removed by winnowed fingerprints of lines.

Texts are cut into lines, and lines into sentences. Blank lines belong to the piece before
them. In every run of pieces that just reaches ``MIN_WORDS`` words, the piece with the
smallest hash is the run's fingerprint. Neighbouring runs mostly share it, so few pieces are
fingerprints, yet every passage of ``MIN_WORDS`` words holds one. Long lines have the smallest
hashes, as they seldom repeat by chance.

Around fingerprints that stand at two places, matches are extended both ways: all runs that a
fingerprint stands for are compared whole, each with its first occurrence in the table, and
runs that overlap make up the passage. So none is missed wherever else its lines stand alone,
and a passage in a third of the documents adds one row per occurrence. Passages are deleted
wherever they are not the first occurrence.

Everything is DataFrame operations on hashes; texts are only read to hash and to rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.common import small_side, stored

MIN_WORDS = 50
#: Runs with more occurrences than this find the first one without a shuffle.
FREQUENT = 1000

#: After a line break if the next line is not blank, and between sentences.
_CUTS = (
    r"(?<=[\n 。！？])(?:(?<=\n)(?![^\S\n]*(?:\n|$))|(?<=[.!?] )(?=\S)|(?<=[。！？])(?=\S))"
)
_BLANKS = " \t\n\x0b\f\r"


def _pieces(text: Column) -> Column:
    """Lines and sentences of a text, which together are the text again."""
    return F.split(F.coalesce(text, F.lit("")), _CUTS)


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of ``min_words`` words from and back from every piece.

    ``hash`` stands for the whole run. ``mark`` is the smallest hash of its pieces, and ``place``
    tells where in the table that piece stands.
    """
    # Hashed before they become rows, so that no later column repeats the work on text.
    hashed = F.transform(
        _pieces(F.col("text")),
        lambda piece: F.struct(
            F.xxhash64(F.trim(piece, F.lit(_BLANKS))).alias("hash"),
            F.regexp_count(piece, F.lit(r"\S+")).alias("words"),
        ),
    )
    # 57 bits of a piece's hash, led by six bits that put long pieces first.
    shortness = F.shiftleft((63 - F.least("words", F.lit(63))).cast("bigint"), 57)
    pieces = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .select("row", "row_key", "doc_id", F.posexplode(hashed).alias("at", "piece"))
        .select("row", "row_key", "doc_id", "at", "piece.*")
        .where("words > 0")
        .withColumn("piece", shortness.bitwiseOR(F.shiftrightunsigned("hash", 7)))
        .drop("hash")
    )
    document = Window.partitionBy("row")
    placed = pieces.withColumn("end", F.sum("words").over(document.orderBy("at"))).withColumn(
        "start", F.col("end") - F.col("words")
    )
    onward = document.orderBy("start").rangeBetween(0, min_words - 1)
    back = document.orderBy("end").rangeBetween(1 - min_words, 0)
    found = placed.select(
        "row_key",
        "doc_id",
        "at",
        "words",
        F.collect_list("piece").over(onward).alias("onward"),
        F.sum("words").over(onward).alias("onward_words"),
        F.collect_list("piece").over(back).alias("back"),
        F.sum("words").over(back).alias("back_words"),
    )
    # A run back that falls short without its last piece is also a run onward from its first.
    runs = F.array(
        F.when(F.col("onward_words") >= min_words, F.struct(F.col("at").alias("first"), F.col("onward").alias("run"))),
        F.when(
            F.col("back_words") - F.col("words") >= min_words,
            F.struct((F.col("at") - F.size("back") + 1).alias("first"), F.col("back").alias("run")),
        ),
    )
    mark = F.array_min("run")
    return (
        found.select("row_key", "doc_id", F.explode(runs).alias("found"))
        .where("found IS NOT NULL")
        .select("row_key", "doc_id", "found.*")
        .select(
            "row_key",
            "doc_id",
            "first",
            (F.col("first") + F.size("run") - 1).alias("last"),
            F.xxhash64("run").alias("hash"),
            mark.alias("mark"),
            F.xxhash64("row_key", F.col("first") + F.array_position("run", mark)).alias("place"),
        )
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of ``min_words`` words in ``docs`` (``row_key``, ``doc_id``, ``text``) that occurred earlier.

    Returns ``row_key``, ``first`` and ``last`` (pieces from 0); longer passages are covered by
    several runs. Earlier means in a document with a smaller id, or further up in the same
    document without sharing a piece.
    """
    runs = stored(_runs(docs, min_words), "line-runs")
    marks = runs.groupBy("mark").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    repeated = small_side(stored(marks.where("a < b").select("mark"), "line-marks"))
    runs = stored(runs.join(repeated, "mark", "left_semi").drop("mark", "place"), "marked-runs")

    first = F.min(F.struct("doc_id", "row_key", "first", "last")).alias("source")
    sources = stored(
        runs.groupBy("hash").agg(first, F.count("*").alias("seen")).where("seen > 1"), "first-runs"
    )
    frequent = small_side(sources.where(F.col("seen") > FREQUENT).drop("seen"))
    placed = runs.join(frequent, "hash", "left")
    others = placed.where("source IS NULL").drop("source")
    return (
        placed.where("source IS NOT NULL")
        .unionByName(others.join(sources.drop("seen"), "hash"))
        .where((F.col("row_key") != F.col("source.row_key")) | (F.col("first") > F.col("source.last")))
        .select("row_key", "first", "last")
    )


def _without(pieces: Column, gone: Column) -> Column:
    """The text of all pieces but those numbered in ``gone``, in time linear in their number."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), gone)
    return F.array_join(F.transform(kept, lambda at: F.get(pieces, at)), "")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, without passages that occurred earlier.

    ``removed_lines`` counts the lines deleted from a document, or sentences where a line has
    several. A document that is a copy of an earlier one becomes empty. Null texts stay null.
    Rows that agree in id and text are one document and keep the same lines. Other columns are
    ignored. Passages are found by whole lines and sentences.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    ranges = F.collect_list(F.struct("first", "last"))
    gone = (
        repeated_runs(docs, min_words)
        .groupBy("row_key")
        .agg(F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(r["first"], r["last"])))).alias("gone"))
    )
    # The text is cut once, before the function that looks its pieces up.
    kept = F.transform(F.array(_pieces(F.col("text"))), lambda pieces: _without(pieces, F.col("gone")))[0]
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.transform(F.array(kept), lambda rest: F.when(rest.rlike(r"\S"), rest).otherwise(""))[0]
    )
    return docs.join(gone, "row_key", "left").select(
        "doc_id", text.alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")
    )
