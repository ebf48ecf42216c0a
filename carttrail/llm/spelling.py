"""Spelling variants: rare words that differ from a frequent one by a single character.

Words at an edit distance of one are found through pivotal grams.  The bigrams of
a word are ordered from the rarest in the vocabulary on; its first three, with ties,
are its prefix, and dynamic programming picks the two of them that are disjoint and
rarest together, its pivots.  One edit spares a pivot, and that pivot lies in the
other word's prefix, at the same place counted from the side without the edit.

That place is a sharp limit: the side without the edit is equal in both words, and
so is one half of the other side.  Pivots are indexed, and prefix grams looked up,
with these equal parts; the few words that meet are then compared in full.

Defined cases: only A-Z are lower-cased; null and empty texts have no words; words
under ``shortest`` characters or ``least`` occurrences are left out; of equally
frequent neighbours the smallest word counts; repeated rows count as often as they
occur; an empty table gives an empty result.  Columns that aren't named are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.llm.inputs import saved
from carttrail.llm.sieve import Sieve, slot_of
from carttrail.llm.word_codes import _BASE, _FOLD, _powers, mix64

WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # A-Z and U+00C0 to U+00FF in UTF-8, lower-cased
BETWEEN = re.compile(rb"[^a-z\x80-\xff]")
PIECE = 1 << 20
GRAM_SLOTS = 1 << 16
SHORTEST = 4  # fewer characters have no three bigrams


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end between words."""
    start = 0
    while start < len(text):
        cut = BETWEEN.search(text, start + PIECE)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, spell: Callable[[int | None, bytes], bytes] | None = None) -> DataFrame:
    """How often each word occurs in the texts: ``word`` and ``n``.

    ``spell`` may respell words; it gets the ``doc_id`` and each distinct word of a document, as UTF-8.
    """
    fold = _FOLD.tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[bytes] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if not text.is_valid:
                    continue
                own: Counter[bytes] = Counter()
                for piece in _pieces(text.as_buffer().to_pybytes().translate(fold)):
                    own.update(WORD.findall(piece))
                if spell is None:
                    total.update(own)
                else:
                    for word, n in own.items():
                        total[spell(doc_id, word)] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()).cast(pa.string()),
                                              pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and a matrix of characters for the words of each length."""
    texts = words.to_pylist()
    sizes = np.array([len(t) for t in texts])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer("".join(texts[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)


def _grams(letters: np.ndarray) -> np.ndarray:
    """Slots of the bigrams; those of characters below 256 are all different."""
    return ((letters[:, :-1] * np.uint64(256) + letters[:, 1:]) % np.uint64(GRAM_SLOTS)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(GRAM_SLOTS, np.int64)
        for _, letters in _by_length(batch.column("word")):
            counts += np.bincount(_grams(letters).ravel(), minlength=GRAM_SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["gram", "n"])


def pivots(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two disjoint bigrams of each row that cost least together."""
    one, at = np.full(len(costs), np.inf), np.zeros(len(costs), np.int64)
    two, left, right = one.copy(), at.copy(), at.copy()
    for place in range(2, costs.shape[1]):
        cheaper = costs[:, place - 2] < one
        one, at = np.where(cheaper, costs[:, place - 2], one), np.where(cheaper, place - 2, at)
        better = one + costs[:, place] < two
        two = np.where(better, one + costs[:, place], two)
        left, right = np.where(better, at, left), np.where(better, place, right)
    return left, right


def _read(letters: np.ndarray) -> np.ndarray:
    """Codes of the first 0, 1, 2, ... characters of each row."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(mix64(letters + np.uint64(1)) * _powers(_BASE, letters.shape[1]), axis=1, out=sums[:, 1:])
    return mix64(sums)


def _keys(ahead: np.ndarray, back: np.ndarray, row: np.ndarray, place: np.ndarray, side: int, probe: bool):
    """Rows and keys for bigrams before the edit: all before it and, of the rest, the first or the second half.

    ``ahead`` and ``back`` hold the codes of the words read from either end.  The word on the other side may be a
    character longer or shorter, so a probe tries both halves that its rest may have there.
    """
    rest = ahead.shape[1] - 1 - place - 2
    firsts, lasts = ([(rest - 1) // 2, (rest - 1) // 2 + 1], [rest // 2, rest // 2 + 1]) if probe else ([rest // 2], [rest - rest // 2])
    tag = mix64(np.uint64(2) * place.astype(np.uint64) + np.uint64(side))
    for half in firsts:
        fits = (half >= 0) & (half <= rest)
        r, p = row[fits], place[fits]
        yield r, mix64(ahead[r, p + 2 + half[fits]] + tag[fits])
    for half in lasts:
        fits = half <= rest
        r, p = row[fits], place[fits]
        yield r, mix64(ahead[r, p + 2] * np.uint64(3) + back[r, half[fits]] + tag[fits])


def _meeting_keys(gram_counts: np.ndarray, probe: bool, index: Sieve | None = None):
    """Index keys of every word's pivots, or the keys under which its prefix grams look others up."""
    ranks = np.empty(GRAM_SLOTS, np.int64)
    ranks[np.argsort(gram_counts, kind="stable")] = np.arange(GRAM_SLOTS)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                grams = _grams(letters)
                rank, last = ranks[grams], grams.shape[1] - 1
                prefix = rank <= np.partition(rank, 2, axis=1)[:, 2:3]
                ahead, back = _read(letters), _read(letters[:, ::-1])
                if probe:
                    row, place = np.nonzero(prefix)
                    sides = (row, place), (row, last - place)
                else:
                    row = np.arange(len(letters))
                    left, right = pivots(np.where(prefix, gram_counts[grams].astype(float), np.inf))
                    sides = (row, left), (row, last - right)
                found = [*_keys(ahead, back, *sides[0], 0, probe), *_keys(back, ahead, *sides[1], 1, probe)]
                row, key = (np.concatenate(x) for x in zip(*found, strict=True))
                if index is not None:
                    met = index.passes(key)
                    row, key = row[met], key[met]
                words = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), words.column("word"), words.column("n")],
                                                 names=["key", "word", "n"])

    return keys


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of distinct words one edit apart, in both orders: ``word``, ``other`` and ``other_n``.

    ``vocabulary`` has each ``word`` once, of at least four characters, and its ``n``.
    """
    counts = np.zeros(GRAM_SLOTS, np.int64)
    for row in vocabulary.select("word").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] = row["n"]
    kind = "key long, word string, n long"
    index = vocabulary.select("word", "n").mapInArrow(_meeting_keys(counts, False), kind)
    held = Sieve(index.select(slot_of("key").alias("slot")))
    probes = vocabulary.select("word", "n").mapInArrow(_meeting_keys(counts, True, held), kind)
    met = (index.join(probes.withColumnsRenamed({"word": "other", "n": "other_n"}), "key")
           .where("word <> other").where(F.levenshtein("word", "other", 1) == 1))
    both = F.explode(F.array(F.struct("word", "other", "other_n"),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return saved(met.select(both.alias("p")).select("p.*"), "near_words").distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.  Each pass doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(ahead, "root", "left"), "roots")
        if step.where("further is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(counted: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of ``counted`` (``word``, ``n``) with at least ``shortest`` characters and ``least`` occurrences.

    ``form`` is the most frequent word one edit away, if it occurs at least ``ratio`` times as often; ``root`` is where
    forms lead in the end, ``n_near`` the number of words one edit away, and ``form_n`` the occurrences of ``form``.
    """
    if shortest < SHORTEST:
        raise ValueError(f"words need at least {SHORTEST} characters")
    vocabulary = saved(counted.groupBy("word").agg(F.sum("n").alias("n"))
                       .where((F.char_length("word") >= shortest) & (F.col("n") >= least)), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    words = saved(vocabulary.join(near, "word", "left").withColumn("best", chosen).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"),
        (-F.col("best.less")).alias("form_n")), "forms")
    roots = _followed(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
