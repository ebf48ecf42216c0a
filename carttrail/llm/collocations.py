"""Phrases whose words occur together far more often than apart, mined by direct-address tiles.

Phrases grow from pairs.  First every word is counted, then every pair of a word
and the next one; frequent pairs become units of their own, are ranked again and
paired with the next word, and so on.  Units and words get ids by falling
frequency, which puts the heavy pairs into few square tiles of the pair table: a
task counts such a tile in one dense array addressed by the two ids.  Thin tiles,
and units beyond the ranks, are counted as sorted coordinates.  Tasks' counts meet
in one sum per pair, so no pair is ever counted in one place.

The ranks and the bitmap of frequent units that every task gets have a fixed size;
where they don't suffice, more pairs travel, and none is lost.

A phrase's score is its count by the sum of the counts of its two parts, at the cut
where that is lowest.  A phrase is left out where a longer frequent phrase around it
occurs at least ``percent`` percent as often.

Defined cases: a null language is ``und``; null and empty texts have no words;
phrases don't reach over a text's end; repeated rows count as often as they occur;
ties go to the more frequent and then to the smaller phrase; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carttrail.llm.inputs import read_corpus_table, saved, whole_text
from carttrail.llm.sieve import Sieve, slot_of
from carttrail.llm.word_codes import mix64, slices
from carttrail.llm.word_spans import strings, word_spans

SPACE = b"\x20\x09"
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
RANKS = 1 << 16      # units, and words, with an id by frequency
TILE_BITS = 10       # ids on a tile's side, as a power of two
DENSE = 1 << 15      # pairs in a tile that are worth a dense array
SCALE = 2_000_000


def unit_code(units: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Code of the unit that a unit and the word after it make."""
    return mix64(units * np.uint64(0x9E3779B97F4A7C15) + words)


class Units(NamedTuple):
    """What tasks know of the frequent units of one length: the codes of the most frequent, and a bitmap of all."""

    codes: np.ndarray
    ids: np.ndarray
    frequent: Sieve


def _units(table: DataFrame) -> Units:
    """``table`` has ``code`` and ``n``."""
    top = [r["code"] for r in table.orderBy(F.desc("n"), "code").limit(RANKS).select("code").collect()]
    codes = np.array(top, np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Units(codes[order], order, Sieve(table.select(slot_of("code").alias("slot"))))


def _ids(codes: np.ndarray, units: Units) -> np.ndarray:
    """Ids by frequency; -1 for units beyond the ranks."""
    if not len(units.codes):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(units.codes, codes), len(units.codes) - 1)
    return np.where(units.codes[at] == codes, units.ids[at], -1)


def _language_codes(words: pa.Array) -> np.ndarray:
    found = word_spans(words, b"")
    codes = np.zeros(len(words), np.uint64)
    codes[np.diff(found.offsets) > 0] = found.codes
    return codes


def _parts(batches: Iterator[pa.RecordBatch]):
    """Slices of the texts as words; each word's code depends on its language as well."""
    for batch in batches:
        lang, at = batch.column("lang"), 0
        languages = _language_codes(lang)
        for part in slices(batch.column("text")):
            words = word_spans(part, SPACE, BREAKS, lower=True)
            text = at + np.repeat(np.arange(len(part)), np.diff(words.offsets))
            yield words, mix64(words.codes + mix64(languages[text])), text, lang
            at += len(part)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, codes, text, lang in _parts(batches):
        found, first, counts = np.unique(codes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), lang.take(pa.array(text[first])),
             strings(words.data, words.starts[first], words.ends[first]), pa.array(counts)],
            names=["code", "lang", "word", "n"])


def count_tiles(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of ids with their counts, tile by tile."""
    side, mask = 1 << TILE_BITS, (1 << TILE_BITS) - 1
    tile = ((a >> TILE_BITS) * (RANKS >> TILE_BITS) + (b >> TILE_BITS)).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    tiles, starts = np.unique(tile[order], return_index=True)
    place = ((a & mask) * side + (b & mask))[order]
    ends, thin = np.append(starts[1:], len(order)), np.ones(len(order), bool)
    for t, lo, hi in zip(tiles.tolist(), starts.tolist(), ends.tolist(), strict=True):
        if hi - lo >= DENSE:
            thin[lo:hi] = False
            cells = np.bincount(place[lo:hi], minlength=side * side)
            used = np.flatnonzero(cells)
            yield ((t // (RANKS >> TILE_BITS) << TILE_BITS) + used // side,
                   (t % (RANKS >> TILE_BITS) << TILE_BITS) + used % side, cells[used])
    rest = order[thin]
    pairs, counts = np.unique(a[rest] * RANKS + b[rest], return_counts=True)
    yield pairs // RANKS, pairs % RANKS, counts


def _count_pairs(length: int, levels: list[Units]):
    """Pairs of a unit of ``length`` words and the word after it, where all their parts are frequent.

    ``levels`` holds the frequent units of 1 to ``length`` words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            unit, word = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            a, b = _ids(unit, levels[-1]), _ids(word, levels[0])
            ranked = (a >= 0) & (b >= 0)
            by_rank = [np.empty(len(level.codes), np.uint64) for level in (levels[-1], levels[0])]
            for codes, level in zip(by_rank, (levels[-1], levels[0]), strict=True):
                codes[level.ids] = level.codes
            for i, j, n in count_tiles(a[ranked], b[ranked]):
                yield _pairs_out(by_rank[0][i], by_rank[1][j], n)
            unit, word = unit[~ranked], word[~ranked]
            order = np.lexsort((word, unit))
            unit, word = unit[order], word[order]
            new = np.flatnonzero(np.append(True, (unit[1:] != unit[:-1]) | (word[1:] != word[:-1]))[:len(unit)])
            yield _pairs_out(unit[new], word[new], np.diff(np.append(new, len(unit))))

        for words, codes, text, _ in _parts(batches):
            n = len(codes) - length
            if n <= 0:
                continue
            single = levels[0].frequent.passes(codes)
            unit, good = codes, single
            for k in range(1, length):
                unit = unit_code(unit[:-1], codes[k:])
                good = good[:-1] & good[1:] & levels[k].frequent.passes(unit)
            whole = words.pieces[:n] == words.pieces[length:]
            chosen = np.flatnonzero(whole & good[:-1] & good[1:])
            held.append((unit[chosen], codes[length:][chosen]))
            if sum(len(x) for x, _ in held) > 1 << 21:
                yield from flush()
        if held:
            yield from flush()

    return count


def _pairs_out(units: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(units.view(np.int64)), pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))],
        names=["unit", "next", "n"])


@F.arrow_udf(LongType())
def _code_of_pair(units: pa.Array, words: pa.Array) -> pa.Array:
    return pa.array(unit_code(np.array(units).view(np.uint64), np.array(words).view(np.uint64)).view(np.int64))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase``, ``length``, ``f``; ``head`` and ``tail``, the phrase without its last and
    its first word.  The second has ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    counted = texts.mapInArrow(_count_words, "code long, lang string, word string, n long")
    words = saved(counted.groupBy("code", "lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)
    units = frequent.select("code", "lang", F.col("word").alias("phrase"), F.lit(None).cast("string").alias("head"), "n")
    tables, levels = [units], [_units(units)]
    last_word = frequent.select(F.col("code").alias("next"), "word")
    for length in range(1, longest):
        pairs = (texts.mapInArrow(_count_pairs(length, levels), "unit long, next long, n long")
                 .groupBy("unit", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        before = tables[-1].select(F.col("code").alias("unit"), "lang", F.col("phrase").alias("head"))
        units = saved(pairs.join(before, "unit").join(last_word, "next").select(
            _code_of_pair("unit", "next").alias("code"), "lang", F.concat_ws(" ", "head", "word").alias("phrase"), "head", "n"), "phrases")
        tables.append(units)
        if length < longest - 1:
            levels.append(_units(units))
    found = [t.select("lang", "phrase", F.lit(i + 1).alias("length"), F.col("n").alias("f"), "head",
                      F.expr("substring(phrase, nullif(locate(' ', phrase), 0) + 1)").alias("tail"))
             for i, t in enumerate(tables)]
    phrases = found[0]
    for table in found[1:]:
        phrases = phrases.unionByName(table)
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its parts'
    counts), ``n`` (all words of the language) and ``score``, ``2,000,000 * a / (l + r)`` rounded down."""
    phrases, totals = frequent_phrases(docs, longest, least)
    long_ones = phrases.where("length > 1")
    around = (long_ones.where("length > 2").select("lang", F.explode(F.array("head", "tail")).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    kept = (long_ones.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("f"))))
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"), "length")
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - length)").alias("right"))
    count = phrases.select("lang", "phrase", "f")
    cuts = (cuts.join(count.withColumnsRenamed({"phrase": "left", "f": "l"}), ["lang", "left"])
            .join(count.withColumnsRenamed({"phrase": "right", "f": "r"}), ["lang", "right"]))
    score = F.expr(f"cast(a as decimal(28,0)) * {SCALE} div (cast(l as decimal(28,0)) + r)")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of ``documents``."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
