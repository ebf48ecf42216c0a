"""Near-duplicate embeddings by iterative quantisation.

A rotation learned on a bounded sample (principal components, then alternating
least squares) turns vectors into balanced binary codes.  Codes are cut into
short parts, each the key of a hash table; vectors meet where a part agrees but
for one bit, and only pairs whose whole codes are close go on.  The original
vectors then decide: a link needs a cosine of at least the threshold, in double
precision.  Larger tables use longer parts, so buckets stay small, and more codes,
each from a rotation of its own, until nearly all sampled pairs at the threshold meet.

Defined cases: null, empty and zero vectors, vectors with null or non-finite
components and vectors of another length than most have no links; equal vectors
are compared once and counted as often as they occur; repeated ids count as
vectors of their own but share a row key; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.components import connected_components
from carttrail.llm.inputs import read_corpus_table, saved

BITS = 64
MISSED = 0.01    # share of the pairs at the threshold that may meet in no table
SAMPLE = 20_000  # vectors that the rotation is learned on
MOST_CODES = 64  # where vectors are so alike that sampled pairs never meet


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x bits) whose signs are balanced codes with little quantisation error."""
    mean = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    reduced = (sample - mean) @ axes[:bits].T
    rotation, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(reduced.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ reduced)
        rotation = (left @ right).T
    return mean, axes[:bits].T @ rotation


def enough_codes(sample: np.ndarray, mean: np.ndarray, projection: np.ndarray, parts: int,
                 least: float) -> tuple[np.ndarray, int]:
    """Rotated projections, side by side, in whose parts all but ``MISSED`` of the pairs at the threshold meet, and
    the number of bits in which the first codes of such a pair may differ."""
    random, bits = np.random.default_rng(9), projection.shape[1]
    # a partner for each vector of the sample, moved as the sample's vectors differ from each other
    away = sample[random.permutation(len(sample))] - sample[random.permutation(len(sample))]
    away -= (away * sample).sum(1, keepdims=True) * sample
    length = np.linalg.norm(away, axis=1)
    one, away = sample[length > 1e-6], away[length > 1e-6] / length[length > 1e-6, None]
    other = least * one + math.sqrt(1 - least ** 2) * away
    met, turned, reach = np.zeros(len(one), bool), [], bits
    while len(turned) < 2 or (~met).sum() > MISSED * len(met) and len(turned) < MOST_CODES:
        turned.append(projection @ np.linalg.qr(random.normal(size=(bits, bits)))[0] if turned else projection)
        differ = ((one - mean) @ turned[-1] >= 0) != ((other - mean) @ turned[-1] >= 0)
        for i in range(parts):
            met |= differ[:, i::parts].sum(1) <= 1
        if len(turned) == 1 and len(one):
            reach = math.ceil(differ.sum(1).mean() + 4 * max(differ.sum(1).std(), 1))
    return np.hstack(turned), reach


def _unit(vectors: pa.Array, dimensions: int) -> np.ndarray:
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), float).reshape(-1, dimensions)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _usable(dimensions: int) -> Column:
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, least: float = 0.95, expected: int = 0) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest ``vec_id`` reachable) and ``kept``.
    The hash tables are laid out for ``expected`` vectors, or for all there are if these are more."""
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = given.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    most = lengths.orderBy(F.desc("count"), "n").first()
    if most is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    dimensions = most["n"]
    usable = given.where(_usable(dimensions))
    classes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
                    .withColumn("key", F.xxhash64("embedding")), "vectors")
    total = classes.count()
    chosen = classes.orderBy("key").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if total == 0:
        chosen = [np.eye(dimensions)[0]]
    sample = np.stack([np.asarray(v, float) for v in chosen])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    mean, projection = learn_rotation(sample, min(BITS, dimensions))
    bits = projection.shape[1]
    part_bits = min(max(int(math.log2(max(total, expected, 2))) - 2, 6), 24)
    parts = max(bits // part_bits, 1)
    projections, reach = enough_codes(sample, mean, projection, parts, least)
    n_codes = projections.shape[1] // bits

    @F.arrow_udf("array<long>")
    def codes(batch: pa.Array) -> pa.Array:
        signs = ((_unit(batch, dimensions) - mean) @ projections >= 0).reshape(-1, bits)
        flat = (signs * (np.uint64(1) << np.arange(bits, dtype=np.uint64))).sum(1, dtype=np.uint64).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * n_codes, pa.int32()), pa.array(flat))

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_unit(a, dimensions) * _unit(b, dimensions)).sum(1) >= least)

    tables = [np.arange(bits)[i::parts] for _ in range(n_codes) for i in range(parts)]
    coded = saved(classes.select("key", codes("embedding").alias("codes")).withColumn("code", F.col("codes")[0]), "codes")
    masks = [sum(1 << int(b) for b in table) for table in tables]
    signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
    exact = F.array(*[F.struct(F.lit(i).alias("t"), F.col("codes")[i // parts].bitwiseAND(F.lit(signed(m))).alias("part"))
                      for i, m in enumerate(masks)])

    def neighbours(n: int) -> Column:
        """The part of table ``n`` as it is, and with each of its bits changed."""
        flips = F.array(*[F.lit(signed(x)).cast("long") for x in (0, *[1 << int(b) for b in tables[n]])])
        part = F.col("codes")[n // parts].bitwiseAND(F.lit(signed(masks[n])))
        return F.transform(flips, lambda flip: F.struct(F.lit(n).alias("t"), part.bitwiseXOR(flip).alias("part")))

    probes = F.flatten(F.array(*[neighbours(n) for n in range(len(tables))]))
    left = coded.select("key", "code", F.explode(probes).alias("p")).select("key", "code", "p.t", "p.part")
    right = coded.select(F.col("key").alias("key_b"), F.col("code").alias("code_b"), F.explode(exact).alias("p")).select(
        "key_b", "code_b", "p.t", "p.part")
    pairs = (left.join(right, ["t", "part"]).where("key < key_b")
             .where(F.bit_count(F.col("code").bitwiseXOR(F.col("code_b"))) <= reach).select("key", "key_b").distinct())
    original = classes.select("key", "embedding")
    links = saved(pairs.join(original, "key")
                  .join(original.withColumnsRenamed({"key": "key_b", "embedding": "embedding_b"}), "key_b")
                  .where(alike("embedding", "embedding_b")).select(F.col("key").alias("a"), F.col("key_b").alias("b")), "links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = classes.select(F.col("key").alias("b"), "copies")
    others = both.join(copies, "b").groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("others"))
    merged = connected_components(links).withColumnsRenamed({"node": "key", "component": "label"})
    lowest = merged.join(classes.select("key", "low"), "key").groupBy("label").agg(F.min("low").alias("lowest"))
    found = (classes.select("key", "low", "copies").join(others, "key", "left")
             .join(merged.join(lowest, "label").select("key", "lowest"), "key", "left")
             .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("lowest", "low").alias("component")))
    own = F.when(_usable(dimensions), F.xxhash64("embedding"))
    component = F.coalesce("component", "vec_id")
    return (given.select("vec_id", own.alias("key")).join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all ``embeddings`` with a cosine of at least 0.95."""
    return near_vectors(read_corpus_table(spark, data_dir, "embeddings"))
