"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns each unit vector; its bucket is the signed axis it lies nearest to.
Vectors at a small angle share a bucket often, and a query also looks into the
buckets of its next nearest axes.  Several tables with other signs make misses
rare.  In each bucket the query's cosines are computed exactly and only its
best few go on, so the rows between tasks grow with queries, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.storage import stored

PART_VECTORS = 20_000
TILE = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int, seed: int = 0) -> np.ndarray:
    """The ``probes`` nearest signed axes of each rotated row, nearest first: axis * 2, plus 1 for its negative side."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        turned = hadamard(turned * s)
    both = np.stack([turned, -turned], axis=2).reshape(len(vectors), 2 * width)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _probe(tables: int, probes: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                vectors = _matrix(part.column("vector"))
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = [nearest_axes(unit, t, probes, seed) + (t << 32) for t in range(tables)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("vector"), pa.array(list(np.hstack(keys).astype(np.int64)))],
                    ["node", "vector", "buckets"])
    return run


def _search(k: int):
    def run(key: tuple, queries: pa.Table, members: pa.Table) -> pa.Table:
        out: list[pa.Table] = []
        schema = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64())])
        if queries.num_rows and members.num_rows:
            order = np.argsort(members.column("node").to_numpy(), kind="stable")
            ids = members.column("node").to_numpy()[order]
            rows = _matrix(members.column("vector").combine_chunks())[order]
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            asked = _matrix(queries.column("asked").combine_chunks())
            asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)
            names = queries.column("query").to_numpy()
            for at in range(0, len(asked), TILE):
                score = asked[at:at + TILE] @ rows.T
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                out.append(pa.table([np.repeat(names[at:at + TILE], best.shape[1]), ids[best.ravel()],
                                     np.take_along_axis(score, best, axis=1).ravel()], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()
    return run


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _search_all(copies: DataFrame, short: DataFrame, k: int) -> DataFrame:
    """``query, node, score``: the ``k`` nearest of all vectors for each node of ``short``, searched in blocks."""
    blocks = -(-copies.count() // PART_VECTORS)
    members = copies.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
    queries = copies.join(short, "node", "left_semi").select(
        F.col("node").alias("query"), F.col("vector").alias("asked"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("against"))
    found = queries.groupBy("against").cogroup(members.groupBy("block")).applyInArrow(
        _search(k), "query long, node long, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return found.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k).drop("nth")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 10, probes: int = 8,
                       seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows found for each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query``
    holds are the queries.  ``score`` is the cosine in double precision of
    the vectors as given; ties go to the smaller id.  Rows whose id or
    embedding is null, whose embedding is empty, all zero or has a null or
    non-finite component, and vectors of another length than most rows take
    no part.  Other columns are ignored.

    Equal vectors are searched once, with their ``k + 1`` smallest ids, which
    are the only ones a query can need.  A crowded bucket is dealt over
    several tasks, each of which sees all of the bucket's queries.  Queries
    whose buckets hold fewer than ``k`` others are compared with all vectors.
    """
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "vec_id is not null and vector is not null and exists(vector, x -> x != 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("vector") == (width["n"] if width else 0))
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = good.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    copies = stored(few.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    asking = stored(good.where("asks").join(copies.select("vector", "node"), "vector").select("vec_id", "node"), "queries")

    hashed = stored(copies.select("node", "vector").mapInArrow(
        _probe(tables, probes, seed), "node long, vector array<double>, buckets array<long>"), "buckets")
    own = F.explode(F.expr(f"transform(sequence(0, {tables - 1}), t -> buckets[t * {probes}])"))
    members = hashed.select("node", "vector", own.alias("bucket"))
    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    members = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    queries = (hashed.join(asking.select("node").distinct(), "node", "left_semi")
               .select("node", "vector", F.explode("buckets").alias("bucket")).join(parts, "bucket")
               .select(F.col("node").alias("query"), F.col("vector").alias("asked"), F.col("bucket").alias("probed"),
                       F.explode(F.expr("sequence(0, parts - 1)")).alias("probed_part")))
    found = (queries.groupBy("probed", "probed_part")
             .cogroup(members.select("node", "vector", "bucket", "part").groupBy("bucket", "part"))
             .applyInArrow(_search(k + 1), "query long, node long, score double"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = stored(found.groupBy("query", "node").agg(F.max("score").alias("score"))
             .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1).drop("nth"), "found")

    # A query counts among its own finds, so it needs more than k ids.
    served = (found.join(copies.select("node", F.size("ids").alias("n")), "node").groupBy("query").agg(F.sum("n").alias("n"))
              .where(F.col("n") > k).select(F.col("query").alias("node")))
    short = stored(asking.select("node").distinct().join(served, "node", "left_anti"), "short")
    if not short.isEmpty():
        found = found.join(short.select(F.col("node").alias("query")), "query", "left_anti").unionByName(
            _search_all(copies, short, k + 1))

    exact = (found.join(copies.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
             .join(copies.select("node", F.col("vector").alias("b"), "ids"), "node")
             .select("query", "ids", _cosine("a", "b").alias("score")))
    by_query = exact.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))  # at most k + 1 vectors
    pairs = (asking.join(by_query, asking["node"] == by_query["query"]).select(F.col("vec_id").alias("query_id"), F.expr(
        f"slice(array_sort(filter(flatten(transform(near, n -> transform(n.ids, i -> struct(-n.score as away, i as id)))), "
        f"c -> c.id != vec_id)), 1, {k})").alias("near")))
    return pairs.select("query_id", F.posexplode("near").alias("pos", "c")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("c.id").alias("vec_id"), (-F.col("c.away")).alias("score"))
