"""Near-duplicate documents by circulant MinHash.

Every text becomes the set of its word shingles.  Two fixed permutations of
the 32-bit numbers make the whole signature: the first scatters the shingles,
the second is read at a position shifted by one more step for every further
coordinate.  Runs of coordinates form band keys; texts that share a band key
are candidates, and a link counts only after the Jaccard similarity of the full
shingle sets has been checked.

Hot groups stay cheap without a cap.  Texts with equal sets are one class from
the start.  Inside a band's bucket the classes are compared with a pivot, not
with each other; linked classes merge, and only classes that are still apart
are compared pair by pair at the end.  Components are therefore those of all
links that banding finds.

Defined cases: null and empty texts have an empty set and link with nothing;
a text shorter than a shingle is one shingle; repeated rows fall into one
class; columns other than ``doc_id`` and ``text`` are ignored; an empty table
gives an empty result; a row without ``doc_id`` keeps its place in a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carttrail.llm.components import connected_components
from carttrail.llm.inputs import read_corpus_table, saved, whole_text
from carttrail.llm.word_codes import mix64, shingle_codes, slices

BANDS, ROWS = 30, 5
PIVOT_ROUNDS = 2


def _permute(x: np.ndarray) -> np.ndarray:
    """In place: a fixed permutation of the 32-bit numbers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(codes: np.ndarray, offsets: np.ndarray, coordinates: int, block: int = 1 << 15) -> np.ndarray:
    """Circulant MinHash signatures (texts x coordinates) of non-empty shingle sets."""
    n = len(offsets) - 1
    out = np.full((coordinates, n), np.uint32(0xFFFFFFFF))
    scattered = _permute((codes >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    for start in range(0, len(codes), block):
        end = min(start + block, len(codes))
        lo = int(np.searchsorted(offsets, start, side="right")) - 1
        hi = int(np.searchsorted(offsets, end, side="left"))
        cuts = np.maximum(offsets[lo:hi], start) - start
        part = scattered[start:end]
        for k in range(coordinates):
            lowest = np.minimum.reduceat(_permute(part + np.uint32(k)), cuts)
            np.minimum(out[k, lo:hi], lowest, out=out[k, lo:hi])
    return out.T


def profile(width: int, bands: int = BANDS, rows: int = ROWS):
    """Arrow function: text to its set size, a key of the set, and one key per band."""

    @F.arrow_udf("n_shingles long, set_key long, bands array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, lists, counts = [], [], [], []
        for part in slices(texts):
            codes, offsets = shingle_codes(part, width)
            full = np.flatnonzero(np.diff(offsets))
            size = np.zeros(len(part), np.int64)
            key = np.zeros(len(part), np.uint64)
            for i in full:
                distinct = np.unique(codes[offsets[i]:offsets[i + 1]])
                size[i] = len(distinct)
                key[i] = np.add.reduce(mix64(distinct), dtype=np.uint64)
            sizes.append(size)
            keys.append(mix64(key + size.astype(np.uint64)).view(np.int64))
            if len(full):
                starts = np.append(offsets[full], offsets[-1])
                found = signatures(codes, starts, bands * rows).reshape(len(full), bands, rows).astype(np.uint64)
                band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(full), bands)).copy()
                for r in range(rows):
                    band = mix64(band * np.uint64(0x9E3779B97F4A7C15) + found[:, :, r])
                lists.append(band.view(np.int64).ravel())
            length = np.zeros(len(part), np.int64)
            length[full] = bands
            counts.append(length)
        joined = lambda xs, kind: np.concatenate(xs) if xs else np.zeros(0, kind)
        ends = np.concatenate([[0], np.cumsum(joined(counts, np.int64))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(joined(sizes, np.int64)), pa.array(joined(keys, np.int64)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(joined(lists, np.int64)))],
            names=["n_shingles", "set_key", "bands"])

    return describe


def similar(width: int, percent: int):
    """Arrow function: whether the Jaccard similarity of two texts' full shingle sets reaches ``percent``."""

    def sets(texts: pa.Array):
        for part in slices(texts):
            codes, offsets = shingle_codes(part, width)
            for i in range(len(part)):
                yield np.unique(codes[offsets[i]:offsets[i + 1]])

    @F.arrow_udf("boolean")
    def reach(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(sets(left), sets(right), strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return reach


def distinct_shingles(width: int):
    """Arrow function: text to the codes of its distinct shingles."""

    @F.arrow_udf("array<long>")
    def codes_of(texts: pa.Array) -> pa.Array:
        lists = []
        for part in slices(texts):
            codes, offsets = shingle_codes(part, width)
            lists += [np.unique(codes[offsets[i]:offsets[i + 1]]).view(np.int64) for i in range(len(part))]
        return pa.array(lists, pa.list_(pa.int64()))

    return codes_of


def _possible_pairs(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of classes with different labels whose sets may still be similar.

    Each set is ordered from its rarest shingle on.  If the first shingle that two sets share stands
    at places ``i`` and ``j``, they share at most ``1 + min(n - i, m - j)``; pairs for which that is
    too few are never made.  Per shingle the classes of its largest label meet the others only.
    """
    sized = members.join(members.groupBy("label").agg(F.count("*").alias("label_size")), "label")
    spread = saved(texts.join(sized, "set_key").select(
        "set_key", "n_shingles", "label", "label_size",
        F.explode(distinct_shingles(width)("text")).alias("shingle")), "shingles")
    rare_first = Window.partitionBy("set_key").orderBy("classes", "shingle")
    head = saved(spread.join(spread.groupBy("shingle").agg(F.count("*").alias("classes")), "shingle")
                 .withColumn("place", F.row_number().over(rare_first))
                 .where(100 * (F.col("n_shingles") - F.col("place") + 1) >= percent * F.col("n_shingles"))
                 .drop("classes"), "rarest")
    largest = (head.groupBy("shingle").agg(F.max(F.struct("label_size", "label"))["label"].alias("largest"),
                                           F.min("label").alias("lo"), F.max("label").alias("hi"))
               .where("lo <> hi").select("shingle", "largest"))
    left = head.join(largest, "shingle").where("label <> largest")
    right = head.withColumnsRenamed({c: f"{c}_b" for c in head.columns if c != "shingle"})
    n, m = F.col("n_shingles"), F.col("n_shingles_b")
    shared = 1 + F.least(n - F.col("place"), m - F.col("place_b"))
    return (left.join(right, "shingle").where("label <> label_b")
            .where(shared * (100 + percent) >= percent * (n + m))
            .select(*_ordered(F.col("set_key"), F.col("set_key_b"))))


def _verified(pairs: DataFrame, texts: DataFrame, check) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(check("text_a", "text_b")).select("a", "b")


def _labelled(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return entries.withColumn("label", F.col("set_key"))
    merged = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "label"})
    return entries.join(merged, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable
    by links of at least ``percent`` similarity, itself included) and ``kept``."""
    corpus = docs.select("doc_id", whole_text().alias("text"))
    seen = saved(corpus.withColumn("p", profile(width, bands, rows)("text")).select("doc_id", "p.*"), "profiles")
    classes = (seen.where("n_shingles > 0").groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    spread = classes.select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = (spread.groupBy("bucket").agg(F.min("set_key").alias("lo"), F.max("set_key").alias("hi"))
              .where("lo <> hi").select("bucket"))
    entries = saved(spread.join(shared, "bucket"), "buckets")

    candidates = entries.select("set_key").distinct().join(classes.select("set_key", "doc_id"), "set_key")
    texts = (corpus.join(candidates, corpus.doc_id.eqNullSafe(candidates.doc_id)).select("set_key", "text"))
    own = profile(width, 1, 1)("text")["set_key"]
    texts = saved(texts.where(own == F.col("set_key")).dropDuplicates(["set_key"]), "candidates")

    check, links, tested = similar(width, percent), None, None
    for turn in range(PIVOT_ROUNDS + 1):
        here = saved(_labelled(entries, links), "labels") if links is not None else _labelled(entries, None)
        # first the same pivot for all buckets of a group, then one of its own for each bucket
        order = F.xxhash64("set_key", "bucket", F.lit(turn)) if turn else F.xxhash64("set_key")
        apart = here.groupBy("bucket").agg(
            F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("size"),
            F.min(F.struct(order.alias("o"), "set_key", "n_shingles", "label")).alias("p"),
        ).where("lo <> hi")
        if turn < PIVOT_ROUNDS:
            met = here.join(apart.select("bucket", "p"), "bucket").where("label <> p.label")
            met = met.where(100 * F.least("n_shingles", "p.n_shingles") >= percent * F.greatest("n_shingles", "p.n_shingles"))
            new = met.select(*_ordered(F.col("set_key"), F.col("p.set_key")))
        else:  # a bucket of two has had its only pair tested
            members = here.join(apart.where("size > 2").select("bucket"), "bucket")
            new = _possible_pairs(members.select("set_key", "n_shingles", "label").distinct(), texts, width, percent)
        new = new.distinct()
        if tested is not None:
            new = new.join(tested, ["a", "b"], "left_anti")
        new = saved(new, "pairs")
        found = saved(_verified(new, texts, check), "links")
        links = found if links is None else links.unionByName(found)
        tested = new if tested is None else tested.unionByName(new)

    merged = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "label"})
    first = (classes.select("set_key", "doc_id").join(merged, "set_key")
             .groupBy("label").agg(F.min("doc_id").alias("low")))
    lowest = merged.join(first, "label").select("set_key", "low")
    alone = classes.select("set_key", F.col("doc_id").alias("own")).join(lowest, "set_key", "left")
    alone = alone.select("set_key", F.coalesce("low", "own").alias("class_id"))
    member = seen.select("doc_id", "n_shingles", "set_key").join(alone, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return member.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates: that with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and ``text`` one stays; rows without text all stay.
    """
    kept = near_duplicates(docs, width, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return left.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ``documents`` whose two-word shingle sets are at least 80 % alike."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"), width=2)
