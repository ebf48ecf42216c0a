"""Benchmark passages in training documents, found with spaced seeds.

A seed mask looks at some of a few neighbouring words and ignores the others, so
it still matches where an ignored word was replaced.  Wherever enough words of a
window agree, at least one mask fits between the replaced ones.  The masked word hashes of
all documents meet those of the benchmark items in one join; around every hit
the item is laid beside as many words of the document, and a window in which enough
words agree confirms the overlap.  Everything runs in Spark expressions, and every
text is split into words once.

Defined cases: null and empty texts hold nothing; words are compared without
case and ASCII punctuation; shorter items than the window must agree as a whole,
those of fewer than eight words in every word; items without an id are looked for like
others and reported with a null; repeated rows give one result; columns other than
the id and the text are carried or ignored, whatever their names; an empty benchmark
or an empty table of documents gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, saved, whole_text

MASKS = ("111111", "1101111", "11110011", "1100010111", "1110001011")
LOOKED_AT = 6  # words that each mask looks at
WINDOW, PERCENT = 16, 80
LEAST_WORDS = 8  # that are laid side by side, unless the whole item has fewer
BROADCAST_ROWS = 1_000_000  # seeds of the benchmark that are sent to every task, about 32 MB


def _word_codes(text: Column) -> Column:
    words = F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7F]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _once(value: Column) -> Column:
    """Compute ``value`` once per row: a generator's output is not copied into the expressions that read it."""
    return F.explode(F.array(value))


def _text_key() -> Column:
    """Tells rows apart whose id is missing or repeated."""
    return F.struct("doc_id", F.xxhash64(whole_text()).alias("text_code"))


def _mask_table(masks: list[str]) -> Column:
    """The masks as a constant: number, length and the places looked at, the last one repeated in short masks."""
    rows = []
    for mask in masks:
        places = [i for i, bit in enumerate(mask) if bit == "1"]
        places += places[-1:] * (LOOKED_AT - len(places))
        rows.append(F.struct(F.lit(int(mask, 2)).alias("number"), F.lit(len(mask)).alias("length"),
                             *[F.lit(place).alias(f"p{i}") for i, place in enumerate(places)]))
    return F.array(*rows)


def _seeds(coded: DataFrame, key: str, masks: Column) -> DataFrame:
    """One row per word position and mask: ``key``, ``at`` and the hash ``seed`` of the words the mask looks at."""
    last = F.size("codes") - F.col("mask.length")
    places = coded.select(key, "codes", F.explode(masks).alias("mask")).where(last >= 0).select(
        key, "codes", "mask", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    words = [F.get("codes", F.col("at") + F.col(f"mask.p{i}")) for i in range(LOOKED_AT)]
    return places.select(key, "at", F.xxhash64("mask.number", *words).alias("seed"))


def _best_windows(aligned: DataFrame) -> DataFrame:
    """Compare ``words`` with ``item_words``, which are equally many, and add ``best``: the most agreeing words in a
    window, where it starts in the document (negated, so that the first of equals is the largest), and its size."""
    same = F.zip_with("words", "item_words", lambda a, b: F.when(a == b, 1).otherwise(0))
    side_by_side = aligned.select("doc_id", "item_id", "text_code", "first", _once(same).alias("same"))
    size = F.least(F.lit(WINDOW), F.size("same"))
    windows = F.transform(F.sequence(F.lit(0), F.size("same") - size), lambda s: F.struct(
        F.aggregate(F.slice("same", s + 1, size), F.lit(0), lambda a, b: a + b).alias("matched"),
        (-(s + F.col("first"))).alias("before"), size.alias("compared")))
    return side_by_side.select("doc_id", "text_code", "item_id", F.array_max(windows).alias("best"))


def _overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best window for each text and benchmark item that overlap: ``doc_id``, ``text_code``, ``item_id``, ``best``."""
    # an item's number stands for its id, which may be missing, and its text
    items = saved(benchmark.select("item_id", whole_text().alias("text")).distinct()
                  .select("item_id", F.xxhash64("item_id", "text").alias("item"), _once(_word_codes(F.col("text"))).alias("codes"))
                  .where("size(codes) > 0"), "benchmark-items")
    long_enough = F.size("codes") >= LEAST_WORDS
    short = sorted(r["n"] for r in items.where(~long_enough).select(F.size("codes").alias("n")).distinct().collect())
    whole = {n: "1" * min(n, LOOKED_AT) for n in short}  # at most seven lengths
    wanted = _seeds(items.where(long_enough), "item", _mask_table(list(MASKS)))
    for n, mask in whole.items():
        wanted = wanted.unionByName(_seeds(items.where(F.size("codes") == n), "item", _mask_table([mask])).where("at = 0"))
    wanted = saved(wanted.withColumnsRenamed({"at": "item_at"}).distinct(), "benchmark-seeds")
    few = wanted.count() <= BROADCAST_ROWS

    coded = saved(docs.select(_text_key().alias("key"), _once(_word_codes(whole_text())).alias("codes")), "word-codes")
    masks = _mask_table(list(dict.fromkeys([*MASKS, *whole.values()])))
    hits = _seeds(coded, "key", masks).join(F.broadcast(wanted) if few else wanted, "seed")
    hits = saved(hits.select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "hits")

    item_codes = items.select("item", "item_id", F.col("codes").alias("item_codes"))
    start = F.greatest(F.lit(0), -F.col("shift"))
    n = F.least(F.size("item_codes"), F.size("codes") - F.col("shift")) - start
    aligned = (coded.join(hits.join(item_codes, "item"), "key")
               .where(n >= F.least(F.lit(LEAST_WORDS), F.size("item_codes")))
               .select("key.*", "item_id", (start + F.col("shift")).alias("first"),
                       F.slice("codes", start + F.col("shift") + 1, n).alias("words"),
                       F.slice("item_codes", start + 1, n).alias("item_words")))
    percent = F.when(F.col("best.compared") < LEAST_WORDS, 100).otherwise(PERCENT)
    return _best_windows(aligned).where(100 * F.col("best.matched") >= percent * F.col("best.compared"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap: ``doc_id``, ``item_id``, ``doc_word`` (where the
    best window starts), ``matched`` and ``compared`` words."""
    return (_overlaps(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("doc_word"), "best.matched", "best.compared"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark passage of at least ``least_words`` words, with all their columns.

    Fewer words than that are often said by chance: a document is not dropped for a two-word answer.
    """
    found = _overlaps(docs, benchmark).where(F.col("best.compared") >= least_words)
    bad = saved(found.select(F.struct("doc_id", "text_code").alias("key")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), _text_key().alias("key"))  # a struct keeps the columns' names apart
    return rows.join(bad, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of ``benchmark`` in all ``documents``."""
    return find_overlaps(*(read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")))
