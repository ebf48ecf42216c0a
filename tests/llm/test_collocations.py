"""Phrases against brute force; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carttrail.llm import collocations


def brute_force(rows, longest, least, percent, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    f[lang, tuple(words[i:j])] += 1
    frequent = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    out = []
    for (lang, phrase), a in frequent.items():
        longer = [b for (other, p), b in frequent.items() if other == lang and len(p) > len(phrase)
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if any(100 * b >= percent * a for b in longer):
            continue
        score, k = min((2_000_000 * a // (f[lang, phrase[:k]] + f[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        out.append((lang, -score, -a, " ".join(phrase).encode(), f[lang, phrase[:k]], f[lang, phrase[k:]]))
    result, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            result.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return result


def made_up_rows(seed):
    r = random.Random(seed)
    words = ["red", "Red", "fox", "jumps", "é", "É", "over", "a", "wall", "x-y", "7"]
    fixed = ["red fox jumps over", "a wall", "é 7 x-y", "go go go go go"]
    rows = [(None, None), ("en", ""), ("en", " .,;\n"), ("", "a wall a wall")]
    for _ in range(150):
        parts = [r.choice(fixed) if r.random() < 0.4 else r.choice(words) for _ in range(r.randrange(30))]
        rows.append((r.choice(["en", "en", "de", None, "und"]), "".join(p + r.choice([" ", "  ", "\t", ". ", ",", "\n", " "]) for p in parts)))
    return rows + rows[-5:]


@pytest.mark.parametrize("ranks, dense", [(1 << 16, 1 << 15), (8, 2), (1 << 16, 1)])
def test_equals_brute_force(spark, monkeypatch, ranks, dense):
    monkeypatch.setattr(collocations, "DENSE", dense)
    monkeypatch.setattr(collocations, "RANKS", ranks)
    monkeypatch.setattr(collocations, "TILE_BITS", min(10, ranks // 8))
    rows = made_up_rows(ranks + dense)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, word string, n int")
    got = [tuple(r) for r in collocations.collocations(docs, 4, 6, 80, 25).orderBy("lang", "rank").collect()]
    assert len(got) > 30 and got == brute_force(rows, 4, 6, 80, 25)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_tiles_count_every_pair():
    r = np.random.default_rng(5)
    a, b = (np.minimum(r.zipf(1.3, 200_000), 60_000) for _ in range(2))
    found = {(i, j): n for part in collocations.count_tiles(a, b) for i, j, n in zip(*(x.tolist() for x in part), strict=True)}
    assert found == Counter(zip(a.tolist(), b.tolist(), strict=True))
