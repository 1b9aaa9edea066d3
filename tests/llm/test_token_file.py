"""The table of bit-packed token ids as an exact round trip."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationwx.llm import token_file, token_ids
from tests.llm.conftest import ODD_TEXTS, sentence


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 15, 16, 17, 31, 32])
def test_bits_round_trip_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001, dtype=np.uint64)
    packed = token_file.pack_bits(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, end in ((0, len(ids)), (0, 0), (5, 6), (65_535, 65_537), (69_999, 70_001)):
        assert (token_file.unpack_bits(packed, bits, start, end) == ids[start:end]).all()


def test_tokens_come_back_in_document_order(spark, documents, tokenizer_file, scratch, monkeypatch):
    monkeypatch.setattr(token_file, "BLOCK_IDS", 300)
    rng = random.Random(3)
    texts = ODD_TEXTS + [sentence(rng, rng.randint(1, 90)) for _ in range(120)] + [sentence(rng, 20_000)]
    ids = rng.sample(range(-50, 1000), len(texts))
    table = f"{scratch}/tokens"
    token_file.write_tokens(documents(list(zip(ids, texts))).repartition(7), table, tokenizer_file, end_id=2)
    got = token_file.read_tokens(spark, table).collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for (doc_id, text), row in zip(sorted(zip(ids, texts)), sorted(got), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)
    some = token_file.read_tokens(spark, table, 100, 300).collect()
    assert sorted(some) == sorted(r for r in got if 100 <= r.doc_id <= 300)


def test_repeated_and_missing_ids_are_kept(spark, documents, tokenizer_file, scratch):
    rows = [(7, "a b"), (7, "a b"), (None, None), (None, "c"), (7, "x")]
    token_file.write_tokens(documents(rows), f"{scratch}/some", tokenizer_file, 2)
    got = token_file.read_tokens(spark, f"{scratch}/some").collect()
    assert sorted(r.start for r in got) == [0, *np.cumsum([r.n_tokens for r in sorted(got, key=lambda r: r.start)])[:-1]]
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [None, None, 7, 7, 7]
    token_file.write_tokens(documents([]), f"{scratch}/none", tokenizer_file, 2)
    assert token_file.read_tokens(spark, f"{scratch}/none").count() == 0


def test_word_table_starts_anew_when_full(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_ids, "TABLE_WORDS", 50)
    monkeypatch.setattr(token_ids, "SLICE_BYTES", 400)
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 40)) for _ in range(60)] + [sentence(rng, 2000), "x" * 3000]
    table, tokenizer = token_ids.WordTable(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    got = []
    for _, ids, offsets in token_ids.encode_column(pa.array(texts), table, 1):
        got += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
