"""Repeated passages against brute force; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from carttrail.llm import word_spans
from carttrail.llm.substring_dedup import without_repeats


def brute_force(rows, width):
    """Per row: words, words removed and the text left, judging every window by itself."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - width + 1):
            if doc_id is not None:
                first[tuple(w[i:i + width])] = min(first.get(tuple(w[i:i + width]), doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - width + 1):
            if doc_id is not None and first[tuple(w[i:i + width])] < doc_id:
                gone |= set(range(i, i + width))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def rows_with_repeats(seed, width):
    r = random.Random(seed)
    word = lambda: r.choice(["ab", "Ab", "é", "x.", "long-word", "7", " ", "q" * 9]) + str(r.randrange(40))
    shared = [[word() for _ in range(n)] for n in (width - 1, width, width + 1, 3 * width + 7)]
    rows = [(5, None), (6, ""), (7, " \n\t "), (None, " ".join(shared[3]))]
    for doc_id in r.sample(range(10, 1000), 40):
        words = [word() for _ in range(r.randrange(30))]
        for _ in range(r.randrange(3)):
            passage = r.choice(shared)
            cut = r.randrange(len(passage) // 2) if r.random() < 0.4 else 0
            words += passage[cut:] + [word() for _ in range(r.randrange(12))]
        rows.append((doc_id, r.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1001, rows[-1][1]), (1002, "same " * (2 * width)), (1003, "same " * (3 * width)), rows[8]]
    # a repeated doc_id with another text around the same passage
    rows += [(rows[-1][0], "x y z " + rows[-1][1]), (2, " ".join(shared[1])), (rows[9][0], " ".join(shared[1] + shared[0]))]
    return rows


@pytest.mark.parametrize("width", [10, 11, 50])
def test_equals_brute_force(spark, width):
    rows = rows_with_repeats(width, width)
    docs = spark.createDataFrame([(*row, 1, 2.0) for row in rows], "doc_id long, text string, place int, code double")
    got = [tuple(r) for r in without_repeats(docs, width).collect()]
    assert sorted(got, key=str) == brute_force(rows, width)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_read_in_blocks(monkeypatch):
    monkeypatch.setattr(word_spans, "BLOCK_BYTES", 16)
    texts = ["one two. three  four", None, "a" * 9000 + " b", "", "two,one", " lead trail "]
    found = word_spans.word_spans(pa.array(texts), b" ", b".,")
    words = word_spans.strings(found.data, found.starts, found.ends).to_pylist()
    assert words == ["one", "two", "three", "four", "a" * 9000, "b", "two", "one", "lead", "trail"]
    assert found.offsets.tolist() == [0, 4, 4, 6, 6, 8, 10]
    assert np.diff(found.pieces).astype(bool).tolist() == [False, True, False, True, False, True, True, True, False]
    codes = dict(zip(words, found.codes.tolist(), strict=True))
    assert len(set(codes.values())) == 8 and found.codes[0] == found.codes[7] and found.codes[1] == found.codes[6]
