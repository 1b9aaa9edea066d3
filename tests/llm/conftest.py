"""Small made-up document tables, with the odd rows that real ones have."""

from __future__ import annotations

import os
import random

import pytest

from stationwx.llm.common import share_package

COLUMNS = "doc_id bigint, text string, lang string, label string, shard string, _key string"


@pytest.fixture
def documents(spark):
    """Makes a table from ``(doc_id, text)`` pairs, with more columns whose names may clash."""
    share_package(spark)

    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", "old", "k") for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng: random.Random, words: int) -> str:
    """Made-up text of so many words."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


#: Made-up texts with nulls, empties, ties, repeats, unusual white space and letters.
ODD_TEXTS = [
    None, "", " \t\n", "one", "One", "one two", "one  two", "onetwo", "Straße İ. naïve x\x1cy\x85z",
    "don't stop. It's fine, OK?", "a\nb\nc", "😀 😀 <|endoftext|> end", "\x00zero", "é é",
]
