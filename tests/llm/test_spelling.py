"""Spelling variants against brute force; all words are made up for the test."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from carttrail.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, shortest, least, ratio):
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def made_up_counts(seed):
    r, counts = random.Random(seed), {}
    for _ in range(60):
        word = "".join(r.choice("abé") for _ in range(r.choice([4, 5, 7, 9, 12])))
        counts[word] = r.choice([1, 3, 400])
        for _ in range(12):
            i, c = r.randrange(len(word) + 1), r.choice("abzÿ")
            changed = r.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:]])
            counts[changed] = r.choice([1, 2, 3, 40])
            word = r.choice([word, changed])
    return counts | {"aaaaaaaa": 5, "aaaaaaa": 70, "aaaaaaaaa": 1000, "q" * 3000: 9, "q" * 3001: 99}


def test_equals_brute_force(spark):
    for seed, shortest in [(1, 4), (2, 4), (3, 7)]:
        counts = made_up_counts(seed)
        rows = [(w, c - c // 2, 1) for w, c in counts.items()] + [(w, c // 2, 2) for w, c in counts.items()]
        got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, other long"), shortest)
        assert {tuple(r) for r in got.collect()} == brute_force(counts, shortest, 2, 10)


def test_pivots_are_the_cheapest_disjoint_pair():
    costs = np.random.default_rng(3).integers(1, 9, (200, 7)).astype(float)
    for row, i, j in zip(costs, *spelling.pivots(costs), strict=True):
        assert j - i >= 2 and row[i] + row[j] == min(row[a] + row[b] for a, b in itertools.combinations(range(7), 2) if b - a >= 2)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 5)
    texts = ["Éclair éclair ÉCLAIR x2y", None, "", "don't 東京abāc", "Don a-b " * 3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == Counter(
        {"Éclair": 2, "éclair": 1, "x": 1, "y": 1, "don": 4, "t": 1, "ab": 1, "c": 1, "a": 3, "b": 3})
    respelled = spelling.count_words(docs, lambda doc_id, word: b"%d" % doc_id).collect()
    assert {r.word: r.n for r in respelled} == {"0": 5, "3": 4, "4": 9}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
