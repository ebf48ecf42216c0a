"""Passages that repeat across documents, found by fixed-block anchors and removed word by word.

Every text is cut into blocks of half a passage, which are indexed.  A passage
that repeats holds at least one whole block of the earlier document, so a
rolling window over the later one must meet it: these meetings are the anchors.
Anchors that two documents share are extended to maximal repeats in two steps.  First
whole stretches around anchors are compared, cut at places that their own words
choose, so that copies are cut alike.  Of equal stretches only the one in the
smallest ``doc_id`` is then compared again, run by run of ``width`` words.  Every
word of a repeat goes from all documents but the one with the smallest ``doc_id``.

Blocks, anchors and first stretches pass between tasks as bits of fixed-size
bitmaps; what is compared is compared exactly, by two codes of 96 bits together.

Defined cases: words are parted by white space and otherwise compared as they are;
null and empty texts have no words; texts shorter than a passage stay whole; a
document never loses a passage to itself or to a row with the same ``doc_id``;
rows without ``doc_id`` lose nothing and take nothing from others; columns other
than ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, saved, whole_text
from carttrail.llm.sieve import SLOT_BITS, Sieve, slot_of, slots
from carttrail.llm.word_codes import WHITE_SPACE, mix64, slices
from carttrail.llm.word_spans import BLOCK_BYTES, WordSpans, range_codes, run_codes, word_spans

ROWS_OUT = 1 << 16
STRETCH = 8  # runs in a stretch, on average
CLEANED = ["n_words", "n_removed", "text"]


def _runs(words: WordSpans, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, and whether each lies within one text."""
    codes = run_codes(words.codes, width, seed)
    return codes, words.pieces[:len(codes)] == words.pieces[width - 1:]


def _codes_out(found: np.ndarray, name: str = "slot") -> Iterator[pa.RecordBatch]:
    for at in range(0, len(found), ROWS_OUT):
        yield pa.RecordBatch.from_arrays([pa.array(found[at:at + ROWS_OUT])], names=[name])


def _block_slots(block: int):
    """Slots of the non-overlapping blocks of every text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), BLOCK_BYTES):
                words = word_spans(part, WHITE_SPACE)
                codes, whole = _runs(words, block)
                place = np.arange(len(codes)) - words.offsets[words.pieces[:len(codes)]]
                yield from _codes_out(np.unique(slots(codes[whole & (place % block == 0)], SLOT_BITS)))

    return index


def _other_code(codes: np.ndarray) -> np.ndarray:
    """Codes whose slots are new, so that windows that shared a block's slot by chance part again."""
    return mix64(codes + np.uint64(1))


def _anchor_codes(block: int, blocks: Sieve):
    """Codes of the rolling windows that meet an indexed block, once for each text."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), BLOCK_BYTES):
                words = word_spans(part, WHITE_SPACE)
                codes, whole = _runs(words, block)
                met = np.flatnonzero(whole & blocks.passes(codes))
                code, text = _other_code(codes[met]), words.pieces[met]
                order = np.lexsort((code, text))
                code, text = code[order], text[order]
                new = np.ones(len(code), bool)
                new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
                yield from _codes_out(code[new].view(np.int64), "code")

    return probe


class Near(NamedTuple):
    words: WordSpans
    starts: np.ndarray  # runs of ``width`` words that hold an anchor, by their first word
    cuts: np.ndarray    # numbers of those runs that open a stretch


def _near(part: pa.Array, width: int, block: int, blocks: Sieve, anchors: Sieve) -> Near:
    words = word_spans(part, WHITE_SPACE)
    n = len(words.codes)
    if n < width:
        return Near(words, np.zeros(0, np.int64), np.zeros(0, np.int64))
    windows = run_codes(words.codes, block)
    anchor = blocks.passes(windows)  # by two independent slots, few windows pass both by chance
    anchor[anchor] = anchors.passes(_other_code(windows[anchor]))
    seen = np.concatenate([[0], np.cumsum(anchor)])
    step = width - block + 1
    starts = np.flatnonzero((words.pieces[:n - width + 1] == words.pieces[width - 1:]) & (seen[step:] > seen[:-step]))
    opens = mix64(words.codes[starts]) % np.uint64(STRETCH) == 0
    opens[:1] = True
    opens[1:] |= (np.diff(starts) > 1) | (np.diff(words.pieces[starts]) > 0)
    return Near(words, starts, np.flatnonzero(opens))


def _stretches(near: Near, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the words that each stretch of runs covers."""
    return near.starts[near.cuts], near.starts[np.append(near.cuts[1:], len(near.starts))[:len(near.cuts)] - 1] + width


def _first_code(codes: np.ndarray, doc_codes: np.ndarray) -> np.ndarray:
    """Code of a stretch together with the document that holds it first."""
    return mix64(codes + mix64(doc_codes.view(np.uint64)))


def _ranges(width: int, block: int, blocks: Sieve, anchors: Sieve, firsts: Sieve | None = None, repeated: Sieve | None = None):
    """Ranges of words to compare: whole stretches, or the runs of the stretches that are first of their kind.

    ``repeated`` leaves out ranges whose code occurs only once.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, doc_codes = 0, np.asarray(batch.column("doc_code"))
            for part in slices(batch.column("text"), BLOCK_BYTES):
                near = _near(part, width, block, blocks, anchors)
                codes, texts = near.words.codes, near.words.pieces
                start, end = _stretches(near, width)
                if firsts is not None:
                    new = firsts.passes(_first_code(range_codes(codes, start, end), doc_codes[at + texts[start]]))
                    start = near.starts[np.repeat(new, np.diff(np.append(near.cuts, len(near.starts))))]
                    end = start + width
                if repeated is not None:
                    again = repeated.passes(range_codes(codes, start, end))
                    start, end = start[again], end[again]
                for cut in range(0, len(start), ROWS_OUT):
                    a, b = start[cut:cut + ROWS_OUT], end[cut:cut + ROWS_OUT]
                    text = pa.array(at + texts[a])
                    check = range_codes(codes, a, b, seed=1) >> np.uint64(32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(range_codes(codes, a, b).view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)),
                         batch.column("doc_id").take(text), batch.column("row_id").take(text),
                         pa.array((a - near.words.offsets[texts[a]]).astype(np.int32)), pa.array((b - a).astype(np.int32))],
                        names=["code", "check", "doc_id", "row_id", "place", "size"])
                at += len(part)

    return extend


def _first_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, doc_codes = (np.array(batch.column(c)) for c in ("code", "doc_code"))
        yield from _codes_out(slots(_first_code(codes.view(np.uint64), doc_codes), SLOT_BITS))


def _met_again(codes: DataFrame) -> DataFrame:
    """Slots of the codes that occur more than once; whole codes are counted, as slots would meet by chance."""
    return codes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select(slot_of("code", SLOT_BITS).alias("slot"))


def _first_holders(ranges: DataFrame) -> DataFrame:
    """The smallest and the largest ``doc_id`` that holds each range."""
    return saved(ranges.groupBy("code", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "firsts")


def _held_before(ranges: DataFrame, first: DataFrame) -> DataFrame:
    """The ranges whose words a document with a smaller ``doc_id`` holds as well."""
    shared = first.where("first < last").select("code", "check", "first")
    return ranges.join(shared, ["code", "check"]).where("doc_id > first").select("row_id", "place", "size")


def repeated_ranges(docs: DataFrame, width: int = 50) -> DataFrame:
    """Ranges that cover every run of ``width`` words that also starts in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id``, ``row_id`` (long) and ``text``.  Returns ``row_id``, ``place``, the number of the
    range's first word, and ``size`` in words.
    """
    block = width // 2
    docs = docs.where("doc_id is not null").withColumn("doc_code", F.xxhash64("doc_id"))
    texts = docs.select("text")
    blocks = Sieve(texts.mapInArrow(_block_slots(block), "slot long"), SLOT_BITS)
    met = texts.mapInArrow(_anchor_codes(block, blocks), "code long")
    anchors = Sieve(_met_again(met), SLOT_BITS)
    columns = f"code long, check int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_id long, place int, size int"
    stretches = docs.mapInArrow(_ranges(width, block, blocks, anchors), columns)
    first = _first_holders(stretches)
    firsts = Sieve(first.select("code", F.xxhash64("first").alias("doc_code")).mapInArrow(_first_slots, "slot long"), SLOT_BITS)
    runs = docs.mapInArrow(_ranges(width, block, blocks, anchors, firsts), columns)
    repeated = Sieve(_met_again(runs), SLOT_BITS)
    runs = docs.mapInArrow(_ranges(width, block, blocks, anchors, firsts, repeated), columns)
    return _held_before(stretches, first).unionByName(_held_before(runs, _first_holders(runs)))


def _clean(texts: pa.Array, ranges: pa.Array | None = None) -> pa.StructArray:
    """Word count, words removed and the text left of each text; ``ranges`` are the repeated ones."""
    counts, removed, left = [], [], []
    at = 0
    for part in slices(texts, BLOCK_BYTES):
        words = word_spans(part, WHITE_SPACE)
        data = words.data.data
        for i in range(len(part)):
            lo, hi = words.offsets[i], words.offsets[i + 1]
            kept = np.ones(hi - lo, bool)
            if ranges is not None and ranges[at + i].is_valid:
                found = ranges[at + i].values
                place, size = np.asarray(found.field("place")), np.asarray(found.field("size"))
                steps = np.bincount(place, minlength=hi - lo + 1) - np.bincount(place + size, minlength=hi - lo + 1)
                kept = np.cumsum(steps)[:-1] == 0
            counts.append(hi - lo)
            removed.append(hi - lo - int(kept.sum()))
            left.append(b" ".join(data[a:b] for a, b in zip(words.starts[lo:hi][kept].tolist(),
                                                            words.ends[lo:hi][kept].tolist(), strict=True)))
        at += len(part)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
        names=CLEANED)


def _unchanged(changed: Sieve):
    """The texts that hold no repeat, in one step, so that a task needs one Python process."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~changed.passes(np.array(batch.column("row_id")).view(np.uint64))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_clean(batch.column("text")).flatten()], names=["doc_id", *CLEANED])

    return clean


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, its words joined by one space."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", whole_text()).alias("row_id"), whole_text().alias("text"))
    ranges = saved(repeated_ranges(rows, width), "repeats")
    changed = Sieve(ranges.select(slot_of("row_id", SLOT_BITS).alias("slot")), SLOT_BITS)  # other texts need no join
    ranges = ranges.distinct().groupBy("row_id").agg(F.collect_list(F.struct("place", "size")).alias("ranges"))
    cleaned = "n_words long, n_removed long, text string"

    @F.arrow_udf(cleaned)
    def clean(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _clean(texts, ranges)

    whole = rows.mapInArrow(_unchanged(changed), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {cleaned}")
    found = rows.where(changed.admits("row_id")).join(ranges, "row_id", "left")
    return found.select("doc_id", clean("text", "ranges").alias("c")).select("doc_id", "c.*").unionByName(whole)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from ``documents`` every passage of 50 words that an earlier document holds; texts come as digests."""
    left = without_repeats(read_corpus_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
