"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts; every path from a root to a node is a rule, a
conjunction of tests on statistics. A logistic regression with a lasso penalty weighs the
rules and drops most. What remains is compiled into one Spark column expression over the
statistics.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import stored
from stationwx.llm.labelled import labelled_sample
from stationwx.llm.words import hash_words, text_slices

THRESHOLD = 0.7
TREES = 8
DEPTH = 3
PENALTY = 0.001

#: A test on one statistic: its number, whether it must be at most the bound, the bound.
Test = tuple[int, bool, float]
Rule = tuple[Test, ...]

def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


#: Upper case, digits, symbols, shouting, stops and line ends, as tables over bytes.
CHARACTERS = [
    _bytes_in(c)
    for c in (string.ascii_uppercase, string.digits, "#$%&*@|<>{}[]=+~^\\/_", "!?", ".,;:", "\n")
]

STATISTICS = [
    "log_length", "distinct_per_root", "distinct_share", "word_length", "upper_share",
    "digit_share", "symbol_share", "shout_share", "stop_share", "line_share",
]


def with_statistics(docs: DataFrame, keep: str) -> DataFrame:
    """The bigint or int column ``keep`` and the ``STATISTICS`` of ``text``.

    Shares are of bytes. A null text counts as empty, and an empty text has zeros only.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = hash_words(data, offsets)
                cuts = bounds.tolist()
                distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(cuts, cuts[1:])])
                size, n_words = np.diff(offsets), np.maximum(np.diff(bounds), 1)
                values = [np.log1p(size), distinct / np.sqrt(n_words), distinct / n_words, size / n_words]
                for characters in CHARACTERS:
                    seen = np.concatenate([[0], np.cumsum(characters[data])])[offsets]
                    values.append(np.diff(seen) / np.maximum(size, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(size)), *[pa.array(v, pa.float64()) for v in values]],
                    [keep, *STATISTICS],
                )

    kept = docs.select(keep, "text")
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return kept.mapInArrow(measure, f"{keep} {kept.dtypes[0][1]}, {columns}")


def tree_rules(tree: str) -> set[Rule]:
    """Every path of a tree, given as Spark prints it, from the root to each node below it."""
    rules: set[Rule] = set()
    path: list[Test] = []
    for line in tree.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, _, feature, sign, bound = found.groups()
            depth = len(indent)
            while path and path[-1][3] >= depth:
                path.pop()
            path.append((int(feature), sign == "<=", float(bound), depth))
            rules.add(tuple(test[:3] for test in path))
    return rules


def rule_holds(rule: Rule) -> Column:
    """A rule as a column: true where all its tests hold."""
    out = F.lit(True)
    for number, at_most, bound in rule:
        value = F.col(STATISTICS[number])
        out &= (value <= bound) if at_most else (value > bound)
    return out


def fit_rules(sample: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules that predict ``label`` from the ``STATISTICS``.

    With only one label in the sample, or none, there is no rule and the intercept stands for
    that label's share.
    """
    counts = dict(sample.groupBy("label").count().collect())
    if len(counts) < 2:
        return (4.0 if counts.get(1) else -4.0), []
    frame = sample.select(array_to_vector(F.array(*STATISTICS)).alias("features"), "label")
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, featuresCol="features", labelCol="label", seed=7
    ).fit(frame)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    if not rules:
        return math.log(counts[1] / counts[0]), []
    met = F.array(*[rule_holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(
        featuresCol="met", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=50
    ).fit(sample.select(array_to_vector(met).alias("met"), "label"))
    weights = lasso.coefficients.toArray().tolist()
    return float(lasso.intercept), [(r, w) for r, w in zip(rules, weights) if w]


def compile_rules(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The ensemble's probability as a column expression."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total += F.when(rule_holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """Score whole texts for quality, learning from ``training`` documents with ``labels.quality``.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on). Null texts
    count as empty ones, whose statistics are all zero. The fit uses a bounded sample of labelled
    rows; see ``labelled_sample``.
    """
    sample = with_statistics(labelled_sample(training, labels, "quality"), "label")
    intercept, rules = fit_rules(stored(sample, "quality-sample"))
    score = compile_rules(intercept, rules)
    return (
        with_statistics(docs, "doc_id")
        .select("doc_id", score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )
