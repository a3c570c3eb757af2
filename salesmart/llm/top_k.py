"""Exact search for the largest inner products, in buckets of like lengths.

Vectors are grouped by their length. Against a bucket, a query's best scores so
far give a local limit for the cosine. No vector reaches a limit above one, and
the bucket is skipped. A high limit leaves each coordinate of a matching vector
a narrow range, and the query's largest coordinates rule out most vectors. At a
low limit only the vectors' lengths do. What is left is multiplied out, so the
result is exact.

Queries that need the same buckets travel together, and only to those buckets: a
limit rules out all vectors that are too short for it before anything is sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.llm.shared import stored

SCALE = 256
BUCKETS = 32
#: Vectors and queries that one step compares.
BLOCK, QUERIES = 4096, 1024
#: From this local cosine on, coordinates prune better than lengths.
COORDINATES_FROM = 0.4
FOCUS = 4
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v, length): components times ``scale``, rounded down. Rows whose id
    or vector is null, or with a null or non-finite component, are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))))


def _in_blocks(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """One row for each block of at most about ``size`` vectors that agree in ``by``."""
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / size).alias("n"))
    return rows.join(sizes, list(by)).groupBy(
        *by, F.pmod(F.xxhash64("vec_id"), "n").alias("block")).agg(
        F.collect_list(F.struct(*[c for c in rows.columns if c not in by])).alias("rows"))


def _matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    own = rows.values
    v = own.field("v").flatten().to_numpy().reshape(len(own), -1)
    return own.field("vec_id").to_numpy(), v, own.field("length").to_numpy(), own


def candidates(q: np.ndarray, q_length: float, limit: float, unit: np.ndarray,
               lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket, longest first, that may reach ``limit`` with the query."""
    everything = np.arange(len(lengths))
    if limit <= 0 or not len(lengths):
        return everything
    local = limit / max(q_length * lengths[0], 1e-300) * (1 - 1e-9)
    if local > 1:
        return everything[:0]
    if local < COORDINATES_FROM:
        return everything[:np.searchsorted(-lengths, -limit / q_length * (1 - 1e-9), "right")]
    angle = np.arccos(local)
    for f in np.argsort(-np.abs(q))[:FOCUS]:
        own = np.arccos(np.clip(q[f] / q_length, -1, 1))
        low, high = np.cos(min(own + angle, np.pi)), np.cos(max(own - angle, 0))
        x = unit[everything, f]
        everything = everything[(x >= low - 1e-9) & (x <= high + 1e-9)]
    return everything


def in_reach(asked: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of queries with every block of vectors of its size, up to the last
    bucket (buckets are numbered from the longest vectors on) that its queries need."""
    places = blocks.groupBy("size").agg(F.collect_list(F.struct("bucket", "block")).alias("at"))
    near = F.filter("at", lambda place: place["bucket"] <= F.col("last"))
    return asked.join(places, "size").select("size", "queries", F.explode(near).alias("at")).select(
        "size", "at.*", "queries")


def _best(k: int):
    """The best ``k`` of each block of vectors for each query of a block."""
    def run(batches):
        for batch in batches:
            for vectors, queries in zip(batch["vectors"], batch["queries"]):
                ids, v, lengths, _ = _matrix(vectors)
                order = np.lexsort((ids, -lengths))
                ids, v, lengths = ids[order], v[order], lengths[order]
                unit = v / np.maximum(lengths, 1e-300)[:, None]
                q_ids, q, q_lengths, own = _matrix(queries)
                found = []
                for i, limit in enumerate(own.field("least").to_numpy(zero_copy_only=False)):
                    at = candidates(q[i], q_lengths[i], limit, unit, lengths)
                    at = at[ids[at] != q_ids[i]]
                    score = v[at] @ q[i]
                    if len(at) and q_lengths[i] * lengths[0] >= 2 ** 52:  # beyond exact doubles
                        score = v[at].astype(object) @ q[i].astype(object)
                    top = np.lexsort((ids[at], -score))[:k]
                    found += [(q_ids[i], ids[at[j]], int(score[j])) for j in top]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query is not its own candidate, nor is a row that repeats its id. Vectors are
    compared only with those of as many components. Rows without a usable vector
    take no part, and an empty table has no result.
    """
    rows = stored(whole_vectors(vectors, scale).withColumn("size", F.size("v")), "vectors")
    edges = rows.agg(F.percentile_approx(
        "length", [i / BUCKETS for i in range(1, BUCKETS)])).first()[0] or []

    def bucket(length: Column) -> Column:
        return sum((F.when(length < e, 1).otherwise(0) for e in sorted(set(edges))), F.lit(0))

    blocks = _in_blocks(rows.withColumn("bucket", bucket(F.col("length"))), BLOCK, "size", "bucket")
    blocks = stored(blocks.select("size", "bucket", "block", F.col("rows").alias("vectors")), "blocks")
    queries = rows.where(is_query)

    def against(own: DataFrame, others: DataFrame) -> DataFrame:
        """The best of ``others`` for each query, which has a limit ``least``."""
        shortest = F.try_divide("least", "length") * (1 - 1e-9)
        last = F.when(F.col("least") > 0, bucket(shortest)).otherwise(BUCKETS)
        asked = _in_blocks(own.withColumn("last", last), QUERIES, "size", "last").select(
            "size", "last", F.col("rows").alias("queries"))
        return others.join(in_reach(asked, others), ["size", "bucket", "block"]).select(
            "vectors", "queries").mapInArrow(_best(k), FOUND)

    # The longest vectors give each query a first limit.
    longest = blocks.join(blocks.groupBy("size").agg(F.min(F.struct("bucket", "block")).alias("at"))
                          .select("size", "at.*"), ["size", "bucket", "block"], "left_semi")
    first = against(queries.withColumn("least", F.lit(float("-inf"))), longest)
    least = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.min("score").cast("double").alias("least"), F.count("*").alias("n")).where(
        F.col("n") >= k).drop("n")
    limited = queries.join(least, "vec_id", "left").fillna(float("-inf"), ["least"])
    found = against(limited.select("vec_id", "v", "length", "size", "least"), blocks)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
