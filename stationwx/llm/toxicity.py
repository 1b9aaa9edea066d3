"""Toxic text found by how well two dictionaries compress it.

One zstandard dictionary is made of the language that sets toxic texts apart, another of
what ordinary texts are made of. Words are compressed one by one. If the toxic dictionary
holds a word, it becomes a single reference and comes out shorter than with the ordinary
dictionary; the share saved is the word's distance. A window of ``WINDOW`` words is as far
as its distinct words together, since a single telling word also turns up in ordinary texts
by chance. A text is as toxic as its farthest window, and thresholds on that distance are
calibrated on labelled texts.

A word counts for the toxic dictionary if it is many times as frequent in toxic texts. Each
toxic text has one vote, shared among its telling words, so the hundreds of rare words that
copies of one text have in common do not get in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import stored, without_documents
from stationwx.llm.labelled import labelled_sample

WINDOW = 32
ORDINARY_WORDS = 20_000
LIFT = 20
LEAST_VOTES = 0.25
VOTE_SHARE = 0.001
LEVEL = 12
CACHED_WORDS = 300_000
THRESHOLD = 0.7

#: Two bytes a character: a reference then saves more than it costs even for short words.
_ENCODING = "utf-16-le"
_MARKS = ".,;:!?\"()[]*-_#&$%|"


def _spaced(word: str) -> bytes:
    return f" {word} ".encode(_ENCODING, "surrogatepass")


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    content = b"".join(_spaced(w) for w in words) or _spaced("")
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=plain)


class WordDistances(dict):
    """Tenths of a word's compressed length that the toxic dictionary saves.

    It is 0 unless the word is one whole reference into the toxic dictionary.
    """

    def __init__(self, toxic: list[str], ordinary: list[str]):
        super().__init__()
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.reference = max((len(self.toxic.compress(_spaced(w))) for w in toxic[-50:]), default=0)

    def __missing__(self, word: str) -> int:
        spaced = _spaced(word)
        length, usual = len(self.toxic.compress(spaced)), len(self.ordinary.compress(spaced))
        found = 0
        if length <= min(self.reference, len(spaced)):
            found = max(0, round(10 * (usual - length) / usual))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


def farthest_window(text: str | None, distances: WordDistances) -> int:
    """The largest distance of any window of the text."""
    words = (text or "").lower().split()
    telling = {w: bare for w in set(words) if distances[bare := w.strip(_MARKS)]}
    farthest, last_seen = 0, {}
    for at, word in enumerate(words) if telling else ():
        if word in telling:
            last_seen.pop(telling[word], None)
            last_seen[telling[word]] = at
            while last_seen[oldest := next(iter(last_seen))] <= at - WINDOW:
                del last_seen[oldest]
            farthest = max(farthest, sum(distances[w] for w in last_seen))
    return farthest


def farthest_windows(docs: DataFrame, toxic: list[str], ordinary: list[str]) -> DataFrame:
    """``doc_id``, ``distance`` of the farthest window of the whole ``text``, and the input's other columns."""
    shared = docs.sparkSession.sparkContext.broadcast((toxic, ordinary))
    names = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.select(*names).dtypes)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = WordDistances(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(len(names)).to_pylist()
                found = [farthest_window(t, distances) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(names)], pa.array(found, pa.int32())], [*names, "distance"]
                )

    return docs.select(*names, "text").mapInArrow(measure, f"{schema}, distance int")


def one_row_per_text(sample: DataFrame) -> DataFrame:
    """``sample`` with copies of a text made one row, which takes the label most of them have."""
    label = (F.avg("label") >= 0.5).cast("int").alias("label")
    return sample.groupBy("text").agg(F.min("doc_id").alias("doc_id"), label).select("doc_id", "text", "label")


def train_dictionaries(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Telling words of toxic texts and frequent words of ordinary ones, the best last.

    Both lists are bounded: by the votes of the sample's toxic texts, and by
    ``ORDINARY_WORDS``.
    """
    toxic_texts = sample.where("label = 1").count()
    ordinary_texts = max(1, sample.where("label = 0").count())
    bare = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(_MARKS)))
    words = sample.select("doc_id", "label", F.explode(F.array_distinct(bare)).alias("word")).where("word <> ''")
    counts = stored(
        words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")
        ),
        "toxic-words",
    )
    lift = F.col("toxic") * ordinary_texts / ((F.col("ordinary") + 0.5) * max(1, toxic_texts))
    telling = counts.where((F.col("toxic") >= 2) & (lift > LIFT)).select("word")
    held = words.where("label = 1").join(telling, "word").select("doc_id", "word")
    shares = held.groupBy("doc_id").agg((1 / F.count("*")).alias("share"))
    votes = held.join(shares, "doc_id").groupBy("word").agg(F.sum("share").alias("votes"))
    least = max(LEAST_VOTES, VOTE_SHARE * toxic_texts)
    chosen = votes.where(F.col("votes") >= least).orderBy("votes", "word").collect()
    usual = counts.where("ordinary > 1").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS)
    return [r["word"] for r in chosen], [r["word"] for r in usual.select("word").collect()][::-1]


def calibrate(measured: DataFrame) -> list[float]:
    """Probability of a toxic label at each distance from 0 on, never falling with distance."""
    rows = {
        r["distance"]: (r["toxic"], r["rows"])
        for r in measured.groupBy("distance")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
        .collect()
    }
    steps: list[list[float]] = []
    for distance in range(max(rows, default=0) + 1):
        toxic, n = rows.get(distance, (0, 0))
        steps.append([toxic, n, 1])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    return [(toxic + 0.1) / (n + 1) for toxic, n, width in steps for _ in range(width)]


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """Score whole texts for toxicity, learning from ``training`` documents with ``labels.toxic``.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on). Null and
    empty texts have no window and get the score of distance 0. Without labelled texts every
    score is low. The fit uses at most a bounded sample of labelled rows, see
    ``labelled_sample``, and copies of a text count once in it.
    """
    sample = stored(one_row_per_text(labelled_sample(training, labels, "toxic")), "toxic-sample")
    toxic, ordinary = train_dictionaries(sample)
    levels = calibrate(farthest_windows(sample, toxic, ordinary))
    measured = farthest_windows(docs.select("doc_id", "text"), toxic, ordinary)
    table = F.array(*[F.lit(float(p)) for p in levels])
    score = F.element_at(table, F.least("distance", F.lit(len(levels) - 1)) + 1)
    return measured.select(
        "doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic, columns unchanged."""
    scores = score_toxicity(docs, docs, labels)
    return without_documents(docs, scores.where("predicted = 1").select("doc_id"))
