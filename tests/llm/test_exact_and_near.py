"""Exact and near duplicates against brute-force groups over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from stationwx.llm import exact_dedup, near_dedup
from stationwx.llm.exact_dedup import END, Trie
from tests.llm.conftest import ODD_TEXTS, sentence


def stripped(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_match_brute_force(documents):
    rng = random.Random(1)
    base = [sentence(rng, n) for n in (1, 5, 40, 3000)] + ODD_TEXTS
    rows = [(i, t and t.replace(" ", " " * rng.randint(1, 2))) for i, t in enumerate(base * 4)]
    found = exact_dedup.exact_duplicates(documents(rows)).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[stripped(t)].append((-len(t or ""), i))
    expected = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items()
        for _, i in g
    }
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected


def test_repeated_and_missing_ids_keep_one_row_a_group(documents):
    found = exact_dedup.exact_duplicates(documents([(1, "a b")] * 3 + [(None, "ab"), (None, "z")])).collect()
    assert len(found) == 5
    assert sum(r["kept"] for r in found) == 2
    assert {r["keep_id"] for r in found if r["group_size"] == 4} == {1}


def test_filters_return_the_columns_of_documents(documents):
    docs = documents([(1, "a b"), (2, "ab"), (3, None), (None, "ab")])
    kept = exact_dedup.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3]
    near = near_dedup.keep_one_per_group(docs)
    assert near.columns == docs.columns and near.count() == 4


def test_empty_tables(documents):
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_trie_gives_back_every_key_and_frees_by_subtree():
    rng = random.Random(2)
    keys = {bytes(rng.choices(b"ab", k=rng.randint(0, 9))) + END for _ in range(300)}
    trie = Trie()
    for key in sorted(keys, key=hash):
        assert trie.terminal(key) is trie.terminal(key)
    assert trie.held_bytes() == sum(map(len, keys))
    before = trie.held_bytes()
    first = [t.key for t in trie.take_largest()]
    assert first and trie.held_bytes() == before - sum(map(len, first))
    assert Counter(first + [t.key for t in trie.take_all()]) == Counter(keys)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def components(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def test_near_groups_match_brute_force(documents):
    rng = random.Random(3)
    texts = list(ODD_TEXTS) * 2
    for length in (6, 30, 120, 400):
        for _ in range(6):
            text = sentence(rng, length)
            texts.append(text)
            for step in range(5):  # chains: each link is close, the ends are not
                text = edited(rng, text, max(1, length // 60))
                texts.append(text)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_dedup.near_duplicates(documents(rows), words=4).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}
    assert len(found) == len(rows)
    assert got == components(rows, 4, 80)


def test_hot_group_is_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    rng = random.Random(4)
    common = sentence(rng, 100)
    rows = [(i, edited(rng, common, 3)) for i in range(60)]
    found = near_dedup.near_duplicates(documents(rows), words=4).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}
    assert got == components(rows, 4, 80)
