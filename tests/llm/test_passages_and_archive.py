"""Benchmark items, repeated passages and revisit records against direct computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from stationwx.llm import decontamination, line_dedup, web_archive
from tests.llm.conftest import ODD_TEXTS, sentence


def edit_distance(item, window):
    """Fewest edits between ``item`` and any part of ``window``, by the full table."""
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(window, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(9)
    for _ in range(200):
        item = bytes(rng.choices(b"abc", k=rng.randint(1, 80)))
        window = bytes(rng.choices(b"abc", k=rng.randint(0, 90)))
        assert decontamination.edit_distance_within(item, window) == edit_distance(item, window)


def test_bound_adds_up_the_blocks_distances():
    rng = random.Random(18)
    data = np.array(rng.choices(b"abc", k=600), np.uint8)
    items = [bytes(rng.choices(b"abc", k=rng.randint(1, 200))) for _ in range(60)]
    low = np.array([rng.randint(0, 500) for _ in items])
    high = np.array([rng.randint(at, 600) for at in low])
    bounds = decontamination.least_edits(items, data, low, high)
    for item, a, b, bound in zip(items, low, high, bounds):
        window = data[a:b].tobytes()
        assert bound == sum(edit_distance(item[i : i + 64], window) for i in range(0, len(item), 64))


def changed(rng, text, share):
    out = []
    for c in text:
        kind = rng.random()
        out.append(c if kind > share else rng.choice(["", rng.choice("abcxyz"), c + rng.choice("abcxyz")]))
    return "".join(out)


def test_planted_items_are_found_and_clean_texts_are_not(spark, documents):
    rng = random.Random(10)
    items = [(i, sentence(rng, rng.randint(12, 60))) for i in range(40)]
    rows, expected = list(enumerate(ODD_TEXTS, 5000)), set()
    for i, text in items:
        for copy, share in enumerate((0, 0.03, 0.08)):
            planted = changed(rng, text, share).upper() if copy == 1 else changed(rng, text, share)
            rows.append((10 * i + copy, f"{sentence(rng, 90)}\n{planted} {sentence(rng, 50)}"))
            expected.add((10 * i + copy, i))
        rows.append((10 * i + 9, sentence(rng, 150)))
    benchmark = spark.createDataFrame([*items, (98, None), (99, " "), (None, "x")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(documents(rows), benchmark).collect()}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)
    kept = decontamination.drop_contaminated(documents(rows), benchmark)
    assert kept.count() == len(rows) - len({i for i, _ in found})
    assert decontamination.find_benchmark_items(documents(rows), benchmark.where("false")).count() == 0


def test_items_are_found_up_to_the_most_edits(spark, documents):
    rng = random.Random(16)
    items = [(i, sentence(rng, rng.randint(20, 60))) for i in range(100)]
    rows = []
    for i, text in items:
        for copy, share in enumerate((0.1, 0.15, decontamination.MAX_EDITS)):
            letters = list(text)
            for at in rng.sample(range(len(text)), int(share * len(text))):
                letters[at] = rng.choice(["", rng.choice("xyz"), letters[at] + rng.choice("xyz")])
            rows.append((1000 * copy + i, f"{sentence(rng, 30)} {''.join(letters)} {sentence(rng, 30)}"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(documents(rows), benchmark).collect()}
    for copy in range(3):
        assert sum((1000 * copy + i, i) in found for i, _ in items) >= 97


def test_white_space_in_documents_does_not_count(spark, documents):
    rng = random.Random(15)
    items = [(i, sentence(rng, rng.randint(12, 60))) for i in range(40)]
    rows = [
        (100 * k + i, f"{sentence(rng, 30)}{gap}\n{text.replace(' ', gap)}\n{sentence(rng, 30)}")
        for k, gap in enumerate(["  ", "    ", "\n\t\t", " " * 40])
        for i, text in items
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(i, i % 100, 0) for i, _ in rows}
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"] :].startswith(items[r["item_id"]][1].split()[0]) for r in found)


def test_items_are_found_in_text_without_spaces(spark, documents):
    """Made-up strings of Chinese characters."""
    rng = random.Random(17)

    def characters(n):
        return "".join(chr(rng.randint(0x4E00, 0x4FFF)) for _ in range(n))

    items = [(i, characters(rng.randint(30, 60))) for i in range(60)]
    rows = [(i, characters(rng.randint(1, 80)) + text + characters(30)) for i, text in items]
    rows += [(i + 100, f"{characters(20)}{text[:12]}一{text[13:]}。") for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 100) for i, _ in rows}


def test_items_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 3)
    rng = random.Random(11)
    items = [(i, sentence(rng, 20)) for i in range(10)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(documents(items), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(i, i, 0) for i in range(10)}


def test_repeated_passages_stay_once(documents):
    rng = random.Random(12)
    passage = "\n".join(sentence(rng, 12) for _ in range(6))
    long_line = sentence(rng, 70)
    short = sentence(rng, 5)

    def around(text):
        return "\n".join([sentence(rng, 9), short, text, sentence(rng, 8)])

    rows = [(i, around(passage if i % 2 else long_line)) for i in range(40)] + list(enumerate(ODD_TEXTS, 100))
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        shared = passage if i % 2 else long_line
        repeated = 1 < i < 100
        gone = f"{short}\n{shared}\n"  # the equal line above belongs to the repeated run
        assert found[i]["text"] == (text.replace(gone, "") if repeated else text)
        assert found[i]["removed_lines"] == (gone.count("\n") if repeated else 0)


def test_passage_repeated_within_a_document(documents):
    rng = random.Random(13)
    passage = "\n".join(sentence(rng, 12) for _ in range(6))
    text = f"start\n{passage}\nmiddle\n{passage}\nend"
    found = line_dedup.drop_repeated_lines(documents([(1, text), (1, text)])).collect()
    assert [r["text"] for r in found] == [f"start\n{passage}\nmiddle\nend"] * 2
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_passages_are_found_whatever_stands_around_their_first_lines(documents):
    rng = random.Random(18)
    lines = [sentence(rng, 12) for _ in range(6)]
    passage = "\n\n".join(lines)
    rows = [(i, f"{line}\n\n{sentence(rng, 9)}\n") for i, line in enumerate(lines)]  # each line alone, earlier
    rows += [(i, f"{sentence(rng, 9)}\n\n{passage}\n\n{sentence(rng, 9)}") for i in (10, 11, 12)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    for i, text in rows:
        assert found[i] == (text.replace(f"{passage}\n\n", "") if i > 10 else text)


def test_passages_of_two_lines_or_within_a_line(documents):
    rng = random.Random(19)
    pair = f"{sentence(rng, 30)}\n{sentence(rng, 30)}\n"
    inner = f"{sentence(rng, 30)}. {sentence(rng, 30)}. "
    rows = [(2 * i, f"{sentence(rng, 9)}\n{pair}{sentence(rng, 9)}") for i in range(20)]
    rows += [(2 * i + 1, f"{sentence(rng, 9)}. {inner}{sentence(rng, 9)}") for i in range(20)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    for i, text in rows:
        assert found[i] == (text.replace(pair, "").replace(inner, "") if i > 1 else text)


def without_earlier_runs(rows, min_words):
    """Texts without the lines of any run of enough words that stands earlier, by comparing all runs."""
    seen, left = set(), {}
    for i, text in rows:
        lines = text.splitlines(keepends=True)
        spans = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
        spans = [(a, b) for a, b in spans if sum(len(x.split()) for x in lines[a:b]) >= min_words]
        first, gone = {}, set()
        for a, b in spans:
            run = tuple(x.strip() for x in lines[a:b])
            if run in seen or first.setdefault(run, b) <= a:
                gone |= set(range(a, b))
        seen |= set(first)
        left[i] = "".join(x for at, x in enumerate(lines) if at not in gone)
    return left


def test_removed_passages_equal_a_comparison_of_all_runs(documents):
    rng = random.Random(20)
    lines = [sentence(rng, rng.choice([1, 2, 3, 5, 9])) for _ in range(12)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(150)]
    found = line_dedup.drop_repeated_lines(documents(rows), min_words=12).collect()
    assert {r["doc_id"]: r["text"] for r in found} == without_earlier_runs(rows, 12)


def test_frequent_passages_and_a_very_long_text(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 3)
    rng = random.Random(21)
    long_text = "\n".join(sentence(rng, 3) for _ in range(100_000))
    shared = "\n".join(sentence(rng, 20) for _ in range(3))
    rows = [(1, long_text), (2, long_text), *((i, f"{sentence(rng, 4)}\n{shared}") for i in range(3, 20))]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert found[1]["text"] == long_text and found[3]["text"] == rows[2][1]
    assert (found[2]["text"], found[2]["removed_lines"]) == ("", 100_000)
    assert all(found[i]["text"] == text.replace(shared, "") for i, text in rows[3:])


RECORDS = (
    "record_id bigint, url string, captured_at timestamp, kind string, headers map<string,string>,"
    " body string, status string"
)


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(14)
    start = dt.datetime(2024, 1, 1)
    records = []
    for i in range(400):
        page = 0 if i % 3 == 0 else rng.randint(1, 12)
        kind = rng.choice(["response", "revisit", "request"])
        url = rng.choice([f"http://Site.example:80/p?id={page}", f"https://www.site.example/p?id={page}#x"])
        at = start + dt.timedelta(hours=rng.randint(0, 240))
        records.append((i, url, at, kind, {"ETag": str(rng.randint(0, 1)), "Content-Length": str(i), "Date": str(i)}, f"b{i}", "s"))
    records += [(900, None, start, "revisit", None, None, None), (901, "http://x.example/", None, "revisit", {}, None, None)]
    found = {r["record_id"]: r for r in web_archive.resolve_revisits(spark.createDataFrame(records, RECORDS)).collect()}
    assert set(found) == {r[0] for r in records if r[3] == "revisit"}
    assert found[900]["status"] == found[901]["status"] == "missing"

    def page_of(r):
        return r[1].split("id=")[1].split("#")[0]

    for r in records[:400]:
        if r[3] != "revisit":
            continue
        earlier = [(o[2], o[0]) for o in records[:400] if o[3] == "response" and page_of(o) == page_of(r) and (o[2], o[0]) < (r[2], r[0])]
        got = found[r[0]]
        if not earlier:
            assert got["status"] == "missing" and got["response_id"] is None and got["body"] is None
            continue
        source = records[max(earlier)[1]]
        assert got["response_id"] == source[0]
        if source[4]["ETag"] == r[4]["ETag"]:
            assert (got["status"], got["body"]) == ("resolved", source[5])
            assert got["headers"] == {"etag": r[4]["ETag"], "content-length": source[4]["Content-Length"], "date": r[4]["Date"]}
        else:
            assert (got["status"], got["body"]) == ("changed", None)


def test_repeated_records_come_back_once_each(spark):
    start, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    page = (1, "http://x.example/a", start, "response", {"ETag": "1"}, "body", None)
    again = (2, "http://x.example/a", later, "revisit", {"ETag": "1"}, None, None)
    records = spark.createDataFrame([page, page, again, again, again], RECORDS)
    found = web_archive.resolve_revisits(records).select("record_id", "response_id", "status", "body").collect()
    assert [tuple(r) for r in found] == [(2, 1, "resolved", "body")] * 3
    assert web_archive.resolve_revisits(records.where("false")).count() == 0
