"""Benchmark passages against brute force, with odd items, odd columns and repeated words."""

from __future__ import annotations

import random

from carttrail.llm import decontamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def best_window(doc: list[str], item: list[str]) -> tuple[int, int, int] | None:
    """Most agreeing words of an accepted window over all ways to lay the texts side by side, its place and its size."""
    found = []
    for shift in range(1 - len(item), len(doc)):
        places = range(max(0, -shift), min(len(item), len(doc) - shift))
        if len(places) < min(decontamination.LEAST_WORDS, len(item)):
            continue
        size = min(decontamination.WINDOW, len(places))
        least = decontamination.PERCENT if size >= decontamination.LEAST_WORDS else 100
        for at in places[:len(places) - size + 1]:
            same = sum(item[j] == doc[j + shift] for j in range(at, at + size))
            if 100 * same >= least * size:
                found.append((same, -(at + shift), size))
    return max(found, default=None)


def test_overlaps_equal_brute_force(spark):
    r = random.Random(2)
    items = [[r.choice("abcdef") for _ in range(n)] for n in (1, 3, 5, 6, 7, 8, 12, 20, 40)]
    docs = [[r.choice("abcdefgh") for _ in range(r.randrange(60))] for _ in range(30)]
    for doc in docs[:20]:  # a part of an item with some words replaced
        item = r.choice(items)
        doc[10:10] = [w if r.random() > 0.15 else "z" for w in item[r.randrange(len(item)):]]
    found = decontamination.find_overlaps(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], DOCS),
                                          spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEMS))
    wanted = {(i, j): best_window(d, t) for i, d in enumerate(docs) for j, t in enumerate(items)}
    assert {(x.doc_id, x.item_id): (x.matched, -x.doc_word, x.compared) for x in found.collect()} == {
        pair: best for pair, best in wanted.items() if best}


def test_items_without_id_are_looked_for(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"so {item} so"), (2, "clean text"), (3, None)], DOCS)
    benchmark = spark.createDataFrame([(None, item), (None, None), (4, "")], ITEMS)
    row, = decontamination.find_overlaps(docs, benchmark).collect()
    assert (row.doc_id, row.item_id, row.doc_word) == (1, None, 1)
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3]


def test_short_items_are_reported_and_drop_documents_on_request(spark):
    docs = spark.createDataFrame([(1, "it is The Answer, they said"), (2, "the other answer")], DOCS)
    benchmark = spark.createDataFrame([(1, "the answer")], ITEMS)
    assert [(r.doc_id, r.compared) for r in decontamination.find_overlaps(docs, benchmark).collect()] == [(1, 2)]
    assert decontamination.drop_contaminated(docs, benchmark).count() == 2
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, least_words=2).collect()] == [2]


def test_columns_of_any_name_are_kept(spark):
    names = ["doc_id", "text", "row_key", "key", "row", "codes", "text_code", "item_id"]
    docs = spark.createDataFrame([(1, "a clean text", *"abcdef")], names)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, "some other words")], ITEMS))
    assert kept.columns == names and [tuple(r) for r in kept.collect()] == [(1, "a clean text", *"abcdef")]


def test_one_word_repeated_many_times(spark):
    docs = spark.createDataFrame([(1, "same " * 20_000)], DOCS)
    row, = decontamination.find_overlaps(docs, spark.createDataFrame([(1, "same " * 30)], ITEMS)).collect()
    assert (row.doc_word, row.matched, row.compared) == (0, 16, 16)
