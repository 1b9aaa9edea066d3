"""An n-gram language model compiled into a weighted backoff automaton.

Training counts every word of the training texts and keeps the longer n-grams that occur at
least ``LEAST_COUNT`` times, whatever the size of the corpus. Both stay a distributed table,
which also says how much of a context's mass its arcs hold.

The contexts are states. A state has an arc for each word seen after it and one failure
arc to its next shorter context. The state before a word is the longest context that ends
there, so all words of a block take their steps at once: while a state has no arc for its word
it follows the failure arc and adds its weight, and at the root the word's own probability
counts.

Discounted counts are interpolated with the shorter context, and the mass taken from single
words goes to one unknown word, so probabilities sum to one. Texts are scored in blocks of
bounded size. A block sends each of its distinct n-grams once, packed into arrays, to the task
that counts it, and gets the counts back in the same order. Those in its texts make up the part
of the automaton that they can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import stored
from stationwx.llm.words import hash_words, mix, text_slices

LEAST_COUNT = 2
ORDER = 3
DISCOUNT = 0.75
HELD_ENTRIES = 2_000_000

#: Tokens of a block of texts, and of the texts whose n-grams are counted together.
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 2_000_000
#: So many of the commonest words have numbers that all tasks know; other words travel as hashes.
NUMBERED_WORDS = 65_536
#: They occur at least once in so many tokens, which bounds the words to choose from.
NUMBERED_SHARE = 1_000_000
#: N-grams that begin with one of so many commonest words are counted by many tasks.
SPREAD_WORDS = 1024

#: Stands for the end of a text, and as a context for its beginning.
END = 0x5851F42D4C957F2D
#: Stands for the missing word after an end.
NOTHING = 0x2545F4914F6CDD1D
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1


def _with_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the bounds of the texts in them."""
    hashes, bounds = hash_words(data, offsets)
    return np.insert(hashes, bounds[1:], np.uint64(END)), bounds + np.arange(len(bounds))


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)


def _counted(slices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the keys in a partition; a table that grows too large is given out early."""
    keys, counts, fresh = [], [], 0
    for found in slices:
        k, n = np.unique(found, return_counts=True)
        keys.append(k)
        counts.append(n)
        fresh += len(k)
        if fresh > HELD_ENTRIES:
            k, n = _sum_by_key(keys, counts)
            keys, counts, fresh = [k], [n], len(k)
            if fresh > HELD_ENTRIES // 2:
                yield from _count_batches(k, n)
                keys, counts, fresh = [], [], 0
    if keys:
        yield from _count_batches(*_sum_by_key(keys, counts))


def _count_batches(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(keys), 100_000):
        part = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["key", "n"]
        )


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (``key``, its hash) occurs in ``text``, ends included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(
            _with_ends(data, offsets)[0]
            for batch in batches
            for _, data, offsets in text_slices(batch.column(0))
        )

    partial = docs.select("text").mapInArrow(count, "key bigint, n bigint")
    return partial.groupBy("key").agg(F.sum("n").alias("n"))


def _word_ids(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` in the sorted ``words`` plus one; 0 where absent."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at + 1, 0)


Counts = dict[int, float] | tuple[np.ndarray, np.ndarray]


def _sorted_counts(counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams in ascending order and their counts."""
    if isinstance(counts, dict):
        counts = np.array([*counts], np.int64), np.array([*counts.values()], float)
    order = np.argsort(counts[0])
    return counts[0][order], counts[1][order]


@dataclass
class Automaton:
    """Words with their probabilities, and by size of the context its arcs and failure arcs."""

    root: np.ndarray
    end: int
    arcs: list[tuple[np.ndarray, np.ndarray]]
    fallback: list[tuple[np.ndarray, np.ndarray]]

    def follow(self, grams: np.ndarray, size: int) -> np.ndarray:
        """Log probability of the last word of each packed n-gram, from the state of those before it."""
        total, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(size, 1, -1):
            keys, weights = self.arcs[n - 2]
            at = _word_ids(grams, keys)
            total[open_[at > 0]] += weights[at[at > 0] - 1]
            open_, grams = open_[at == 0], grams[at == 0]
            contexts, weights = self.fallback[n - 2]
            at = _word_ids(grams >> _ID_BITS, contexts)
            total[open_[at > 0]] += weights[at[at > 0] - 1]
            grams = grams & ((1 << _ID_BITS * (n - 1)) - 1)
        total[open_] += self.root[grams]
        return total

    def score_words(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log probability of every word of the texts with these ``bounds``."""
        place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
        total, grams, longest = np.zeros(len(ids)), ids, len(self.arcs) + 1
        for size in range(2, longest + 1):
            before = np.roll(ids, size - 1)
            before[place == size - 2] = self.end
            grams = before << _ID_BITS * (size - 1) | grams
            now = place >= size - 2 if size == longest else place == size - 2
            total[now] = self.follow(grams[now], size)
        return total

    def score(self, ids: list[int]) -> float:
        """Log probability of one text's words."""
        return float(self.score_words(np.array(ids, np.int64), np.array([0, len(ids)])).sum())


def compile_automaton(
    words: np.ndarray,
    root: np.ndarray,
    counts: Counts,
    grams: list[Counts],
    held: list[Counts] | None = None,
) -> Automaton:
    """Build the automaton from counts of frequent n-grams, shorter ones first.

    ``words`` are sorted hashes, ``root`` their log10 probabilities, ``counts`` the counts
    of single words by id and ``grams`` those of packed bigrams, trigrams and so on. If these
    are only some of a model's n-grams, ``held`` has the discounted counts of all arcs of each
    context, for the contexts of each level.
    """
    end = int(_word_ids(np.array([END], np.uint64), words)[0])
    model = Automaton(np.concatenate([[0.0], root]), end, [], [])
    contexts, context_counts = _sorted_counts(counts)
    for n, level in enumerate(grams, 2):
        keys, found = _sorted_counts(level)
        if held is None:
            leading, of = np.unique(keys >> _ID_BITS, return_inverse=True)
            kept = np.bincount(of, found - DISCOUNT, len(leading))
        else:
            leading, kept = _sorted_counts(held[n - 2])
        mass = np.maximum(1.0 - kept / context_counts[_word_ids(leading, contexts) - 1], 1e-9)
        below = 10.0 ** model.follow(keys & ((1 << _ID_BITS * (n - 1)) - 1), n - 1)
        context = keys >> _ID_BITS
        own = (found - DISCOUNT) / context_counts[_word_ids(context, contexts) - 1]
        model.arcs.append((keys, np.log10(own + mass[_word_ids(context, leading) - 1] * below)))
        model.fallback.append((leading, np.log10(mass)))
        contexts, context_counts = keys, found
    return model


def _pack(values: np.ndarray) -> bytes:
    """Integers or floats as compressed bytes, those of equal significance side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).view(kind).ravel()


def _numbered(hashes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as numbers: places in ``common``, then in the sorted hashes of the others, also returned."""
    order = np.argsort(common)
    at = _word_ids(hashes, common[order])
    numbers = order[at - 1]
    others, place = np.unique(hashes[at == 0], return_inverse=True)
    numbers[at == 0] = len(common) + place
    return numbers.astype(np.uint32), others


def _text_blocks(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Blocks of texts as packed word numbers, with the texts' ids, bounds and purposes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = _with_ends(data, offsets)
                held.append((hashes, np.diff(bounds), batch.slice(row, len(offsets) - 1).drop_columns("text")))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield packed(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield packed(block, held)

    def packed(block: int, held: list[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]) -> pa.RecordBatch:
        hashes, lengths, rows = zip(*held)
        numbers, others = _numbered(np.concatenate(hashes), common)
        rows = pa.Table.from_batches(rows).to_pydict()
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([block]),
                "words": [_pack(numbers)],
                "others": [_pack(others)],
                "lengths": [_pack(np.concatenate(lengths))],
                "doc_ids": pa.array([rows["doc_id"]], pa.list_(pa.int64())),
                "counted": pa.array([rows["counted"]], pa.list_(pa.bool_())),
                "scored": pa.array([rows["scored"]], pa.list_(pa.bool_())),
            }
        )

    return texts.select("doc_id", "text", "counted", "scored").mapInArrow(
        cut,
        "block bigint, words binary, others binary, lengths binary, doc_ids array<bigint>,"
        " counted array<boolean>, scored array<boolean>",
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left) + right)


class _Block:
    """The distinct pairs and triples of a block of texts, in the order in which they are sent.

    Every token stands for the pair that it ends and for the triple of that pair and the next
    word, which is ``NOTHING`` after an end.
    """

    def __init__(self, row: dict, common: np.ndarray, parts: int) -> None:
        self.words = _unpack(row["words"], np.uint32)
        self.names = np.concatenate([common, _unpack(row["others"], np.uint64)])
        self.lengths = _unpack(row["lengths"], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        first, third = np.roll(self.words, 1), np.roll(self.words, -1)
        first[self.bounds[:-1]], third[self.bounds[1:] - 1] = 0, 1
        pairs, pair_of = np.unique(first.astype(np.uint64) << np.uint64(32) | self.words, return_inverse=True)
        left, right = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        begins = self.names[left]
        part = np.where(left < SPREAD_WORDS, _pair_keys(begins, self.names[right]), mix(begins)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.left, self.right, self.part = left[order], right[order], part[order]
        self.pair_of = place[pair_of]
        triples, self.triple_of = np.unique(
            self.pair_of.astype(np.uint64) << np.uint64(32) | third, return_inverse=True
        )
        self.pair, self.third = (triples >> np.uint64(32)).astype(np.int64), triples.astype(np.uint32)


def _sent(texts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """Each block's distinct triples with their counts in training texts, by the part that sums them up."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, common, parts)
                counted = np.repeat(np.array(row["counted"], float), block.lengths)
                counts = np.bincount(block.triple_of, counted, len(block.pair)).astype(np.uint32)
                cuts = np.flatnonzero(np.diff(block.part, prepend=np.uint64(parts), append=np.uint64(parts)))
                for a, b in zip(cuts, cuts[1:]):
                    c, d = np.searchsorted(block.pair, [a, b])
                    sizes = np.bincount(block.pair[c:d] - a, minlength=b - a).astype(np.uint32)
                    words = np.concatenate([block.left[a:b], block.right[a:b], block.third[c:d]])
                    rare = words >= len(common)
                    others, place = np.unique(words[rare], return_inverse=True)
                    words[rare] = len(common) + place
                    words[1 : b - a] -= words[: b - a - 1].copy()
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": pa.array([int(block.part[a])], pa.int64()),
                            "block": pa.array([row["block"]], pa.int64()),
                            "words": [_pack(words)],
                            "others": [_pack(block.names[others])],
                            "sizes": [_pack(sizes)],
                            "counts": [_pack(counts[c:d])],
                        }
                    )

    return texts.select("block", "words", "others", "lengths", "counted").mapInArrow(
        send, "part bigint, block bigint, words binary, others binary, sizes binary, counts binary"
    )


def _summed(sent: DataFrame, common: np.ndarray) -> DataFrame:
    """The model's counts for every block, in the order in which the block sent its n-grams.

    ``n`` has the counts of triples, pairs and first words, 0 for n-grams not kept, and ``held``
    the discounted counts of all arcs of pairs and first words. The commonest first words are
    counted in many parts, whose shares are in ``spread_n`` and ``spread_held``.
    """

    def add(part: pa.Table) -> pa.Table:
        keys, sizes, counts, ends = [], [], [], []
        for row in part.select(["words", "others", "sizes", "counts"]).to_pylist():
            words, size = _unpack(row["words"], np.uint32), _unpack(row["sizes"], np.uint32)
            words[: len(size)] = np.cumsum(words[: len(size)], dtype=np.uint32)
            names = np.concatenate([common, _unpack(row["others"], np.uint64)])
            left, right, third = np.split(words, [len(size), 2 * len(size)])
            pairs = _pair_keys(names[left], names[right])
            triples = _pair_keys(np.repeat(pairs, size), names[third])
            triples[third == 1] = NOTHING
            starts = np.flatnonzero(np.diff(left.astype(np.int64), prepend=-1))
            keys.append((triples, pairs, names[left[starts]]))
            sizes.append((size, np.diff(starts, append=len(left))))
            counts.append(_unpack(row["counts"], np.uint32))
            ends.append((len(triples), len(pairs), len(starts)))
        triples, pairs, firsts = (np.concatenate(k) for k in zip(*keys))
        in_pair, in_first = (np.concatenate(k) for k in zip(*sizes))
        _, some, triple_of = np.unique(triples, return_index=True, return_inverse=True)
        n_triple = np.bincount(triple_of, np.concatenate(counts))
        n_triple[(n_triple < LEAST_COUNT) | (triples[some] == NOTHING)] = 0
        _, some_pair, pair_of = np.unique(pairs, return_index=True, return_inverse=True)
        of_triple = np.repeat(pair_of, in_pair)
        n_pair = np.bincount(of_triple, np.concatenate(counts))
        held_pair = np.bincount(of_triple[some], np.maximum(n_triple - DISCOUNT, 0), len(n_pair))
        names, first_of = np.unique(firsts, return_inverse=True)
        of_pair = np.repeat(first_of, in_first)
        n_first = np.bincount(of_pair[some_pair], n_pair)
        n_pair[n_pair < LEAST_COUNT] = 0
        held_first = np.bincount(of_pair[some_pair], np.maximum(n_pair - DISCOUNT, 0), len(n_first))
        at = _word_ids(common[:SPREAD_WORDS], names)
        spread = [np.where(at > 0, x[at - 1], 0.0).tolist() for x in (n_first, held_first)]
        cuts = np.cumsum([(0, 0, 0), *ends], axis=0)
        n, held = [], []
        for (a, b, c), (d, e, f) in zip(cuts, cuts[1:]):
            all_n = [n_triple[triple_of[a:d]], n_pair[pair_of[b:e]], n_first[first_of[c:f]]]
            n.append(_pack(np.concatenate(all_n).astype(np.int64)))
            held.append(_pack(np.concatenate([held_pair[pair_of[b:e]], held_first[first_of[c:f]]])))
        nulls = [None] * (len(n) - 1)
        return pa.table(
            {
                "part": part["part"],
                "block": part["block"],
                "n": pa.array(n, pa.binary()),
                "held": pa.array(held, pa.binary()),
                "spread_n": pa.array([spread[0], *nulls], pa.list_(pa.float64())),
                "spread_held": pa.array([spread[1], *nulls], pa.list_(pa.float64())),
            }
        )

    return sent.groupBy("part").applyInArrow(
        add,
        "part bigint, block bigint, n binary, held binary, spread_n array<double>, spread_held array<double>",
    )


def _spread_words(summed: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the commonest words, and of their arcs, over all parts."""
    shares = summed.where("spread_n IS NOT NULL").select(F.posexplode(F.arrays_zip("spread_n", "spread_held")))
    total = np.zeros((2, size))
    for r in shares.groupBy("pos").agg(F.sum("col.spread_n").alias("n"), F.sum("col.spread_held").alias("held")).collect():
        total[:, r["pos"]] = r["n"], r["held"]
    return total[0], total[1]


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model of ``training``.

    ``training`` is a condition on the rows of ``docs`` or a frame of other texts (``text``).
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with one added to every count) and ``score`` (the model), both
    log10 probabilities of the whole text with its end. Null texts count as empty and consist
    of their end. Without training texts every word is unknown. Repeated rows are scored each.
    """
    if isinstance(training, Column):
        texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("counted"), F.lit(True).alias("scored"))
    else:
        learned = training.select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.lit(True), F.lit(False))
        texts = docs.select("doc_id", "text", F.lit(False).alias("counted"), F.lit(True).alias("scored")).union(learned)
    vocabulary = stored(count_words(texts.where("counted")), "lm-words")
    totals = vocabulary.agg(
        F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("int")), F.sum((F.col("n") == 2).cast("int"))
    ).first()
    tokens, types, once, twice = (int(x or 0) for x in totals)
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    unknown = float(np.log10(discount * types / tokens)) if tokens else 0.0

    choice = vocabulary.where((F.col("key") != END) & (F.col("n") >= tokens // NUMBERED_SHARE))
    commonest = choice.orderBy(F.desc("n"), "key").limit(NUMBERED_WORDS - 2).collect()
    common = np.array([END, NOTHING, *[r["key"] & (1 << 64) - 1 for r in commonest]], np.uint64)
    blocks = stored(_text_blocks(texts, common), "lm-texts")
    parts = max(8, blocks.count() * BLOCK_TOKENS // PART_TOKENS)
    summed = stored(_summed(_sent(blocks, common, parts), common), "lm-counts")
    spread_n, spread_held = _spread_words(summed, len(common[:SPREAD_WORDS]))

    def traverse(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = _Block(row, common, parts)
        n_triple, n_pair, held_pair = np.zeros(len(block.pair), np.int64), np.zeros(len(block.left), np.int64), np.zeros(len(block.left))
        n_word, held_word = np.zeros(len(block.names), np.int64), np.zeros(len(block.names))
        for answer in answers.select(["part", "n", "held"]).to_pylist():
            a, b = np.searchsorted(block.part, np.array([answer["part"], answer["part"] + 1], np.uint64))
            c, d = np.searchsorted(block.pair, [a, b])
            n_triple[c:d], n_pair[a:b], n = np.split(_unpack(answer["n"], np.int64), [d - c, d - c + b - a])
            held_pair[a:b], held = np.split(_unpack(answer["held"], np.float64), [b - a])
            firsts = np.unique(block.left[a:b])
            n_word[firsts], held_word[firsts] = n, held
        n_word[: len(spread_n)], held_word[: len(spread_n)] = spread_n, spread_held
        root = np.full(len(n_word), unknown)
        root[n_word > 0] = np.log10((n_word[n_word > 0] - discount) / max(1, tokens))
        base = np.log10((n_word + 1) / (tokens + types + 1))[block.words]
        known = n_word[block.words] > 0

        order = np.argsort(block.names)
        ids = np.empty(len(order), np.int64)
        ids[order] = np.arange(1, len(order) + 1)
        pair_ids = ids[block.left] << _ID_BITS | ids[block.right]
        kept = n_triple > 0
        triple_ids = pair_ids[block.pair[kept]] << _ID_BITS | ids[block.third[kept]]
        counts = [(pair_ids[n_pair > 0], n_pair[n_pair > 0]), (triple_ids, n_triple[kept])]
        shares = [(k[held > 0], held[held > 0]) for k, held in ((ids, held_word), (pair_ids, held_pair))]
        model = compile_automaton(block.names[order], root[order], (ids, n_word), counts, shares)
        score = model.score_words(ids[block.words], block.bounds)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.bounds[:-1])

        columns = [
            pa.array(row["doc_ids"], pa.int64()),
            pa.array(block.lengths),
            pa.array(by_text(known.astype(np.int64))),
            pa.array(np.full(len(block.lengths), tokens, np.int64)),
            pa.array(by_text(base)),
            pa.array(by_text(score)),
        ]
        return pa.table(columns, schema).filter(pa.array(row["scored"], pa.bool_()))

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_tokens", pa.int64()),
            ("n_known", pa.int64()),
            ("train_tokens", pa.int64()),
            ("base_score", pa.float64()),
            ("score", pa.float64()),
        ]
    )
    return (
        blocks.groupBy("block")
        .cogroup(summed.select("block", "part", "n", "held").groupBy("block"))
        .applyInArrow(
            traverse,
            "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )
