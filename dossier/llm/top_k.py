"""Exact top-k search by inner product, as a Voronoi join.

Data and queries are grouped by their nearest pivot.  A summary of the data
groups (how far each one's nearest members are from its pivot) gives every
query group a score that k vectors are sure to reach for each of its queries.
A data vector is sent to a query group only if its own bound, from the group's
centre and radius, can reach that score.  Each block of queries is then solved
against one slice of those vectors at a time by matrix products, and the best
of all slices are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 64
QUERIES = 512  # in a block; also how many queries one query group has on average
SLICE = 16_384  # data vectors that one task holds, about

SCALE = 1024
EXACT = 2.0**53  # up to here doubles hold every integer


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or
    has a component that is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _rows(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), -1)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products, by floating-point matrix product where that is exact."""
    largest = (np.abs(queries).max(initial=0).astype(float)
               * np.abs(data).max(initial=0) * max(1, data.shape[1]))
    if largest < EXACT:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    return queries @ data.T


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row and its distance."""
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1)
    own = squares.argmin(axis=1)
    return own, np.linalg.norm(rows - pivots[own], axis=1)


def _sure_scores(centres: np.ndarray, radii: np.ndarray, pivots: np.ndarray, group: np.ndarray,
                 distance: np.ndarray, k: int) -> np.ndarray:
    """For each query group, a score that k listed data vectors reach for all of its
    queries; ``group`` and ``distance`` place these vectors about the pivots."""
    out = np.full(len(centres), -np.inf)
    if len(group) >= k:
        for i, (centre, radius) in enumerate(zip(centres, radii)):
            least = (pivots[group] @ centre - np.linalg.norm(centre) * distance
                     - radius * (np.linalg.norm(pivots[group], axis=1) + distance))
            out[i] = np.partition(least, len(least) - k)[len(least) - k]
    return out - 1e-9 * np.abs(np.where(np.isfinite(out), out, 0)) - 1


def exact_top_k(queries: DataFrame, data: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k data vectors with the largest inner
    product for each query, other than itself; all, if there are fewer.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  Rows
    without a vector take no part.  Shorter vectors are filled up with zeros.
    Ties go to the smaller id.  An id that repeats counts once for each
    different vector.  Other columns are ignored.
    """
    spark = data.sparkSession
    data, queries = (t.where("vector IS NOT NULL AND vec_id IS NOT NULL")
                     .select(F.col("vec_id").cast("long"), "vector").distinct()
                     for t in (data, queries))
    size, width, asked = (data.agg(F.count("*"), F.max(F.size("vector"))).first()
                          + queries.agg(F.count("*")).first())
    schema = "query_id long, rank int, vec_id long, score long"
    if not size or not asked or not width:
        return spark.createDataFrame([], schema)
    # Pivots are a fixed number of vectors, in the order of a hash.
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((len(sample), width))
    for row, found in zip(pivots, sample):
        row[:len(found["vector"])] = found["vector"]
    centres = pivots[:max(1, min(PIVOTS, asked // QUERIES))]
    slices = -(-size // SLICE)

    def packed(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.zeros((batch.num_rows, width), np.int64)
        for row, values in zip(rows, batch.column(1)):
            found = values.values.to_numpy()[:width]
            row[:len(found)] = found
        return rows

    def batch_of(names: str, *columns: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, distance = _nearest(packed(batch).astype(float), pivots)
                order = np.lexsort([distance, own])
                place = np.arange(len(order)) - np.searchsorted(own[order], own[order])
                best = order[place <= k]
                yield batch_of("pivot distance", own[best], distance[best])

    near = Window.partitionBy("pivot").orderBy("distance")
    summary = (data.mapInArrow(summarise, "pivot long, distance double")
               .withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1)
               .select("pivot", "distance").collect())

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = packed(batch)
                own, distance = _nearest(rows.astype(float), centres)
                yield batch_of("vec_id group distance vector", batch.column(0), own, distance,
                               [r.tobytes() for r in rows])

    placed = queries.mapInArrow(
        place_queries, "vec_id long, group long, distance double, vector binary").checkpoint()
    groups = {r["group"]: r for r in placed.groupBy("group").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    used = sorted(groups)
    radii = np.array([groups[g]["radius"] for g in used])
    blocks = {g: -(-groups[g]["n"] // QUERIES) for g in used}
    # One more than k vectors, since a query may be among them itself.
    sure = _sure_scores(centres[used], radii, pivots, np.array([r["pivot"] for r in summary]),
                        np.array([r["distance"] for r in summary]), k + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = packed(batch)
            if batch.num_rows:
                able = (rows @ centres[used].T
                        + np.linalg.norm(rows, axis=1)[:, None] * radii + 1 >= sure)
                binary = np.array([r.tobytes() for r in rows], object)
                ids, own = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                for i, g in enumerate(used):
                    to = np.flatnonzero(able[:, i])
                    for block in range(blocks[g]):
                        yield batch_of("group block slice vec_id vector", np.full(len(to), g),
                                       np.full(len(to), block), own[to], ids[to],
                                       binary[to])

    def solve(block: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(near):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        near = near.sort_values("vec_id")
        ids, own = near["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        out, rows = [], _rows(near["vector"])
        for start in range(0, len(block), 64):
            part = own[start:start + 64]
            scores = _scores(_rows(block["vector"].iloc[start:start + 64]), rows)
            for query, found in zip(part, scores):
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition(found[others], len(others) - k)[len(others) - k]
                    others = others[found[others] >= least]
                best = others[np.lexsort([ids[others], -found[others]])[:k]]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best],
                                         "score": found[best]}))
        return pd.concat(out)

    keys = ["group", "block", "slice"]
    # By a hash, since ids may have a common step.
    sliced = data.withColumn("slice", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(slices)))
    sent = sliced.mapInArrow(send, "group long, block long, slice long, vec_id long, vector binary")
    per_group = F.create_map(*[F.lit(int(x)) for g in used for x in (g, blocks[g])])
    blocked = placed.select(
        "group", F.pmod(F.xxhash64("vec_id"), per_group[F.col("group").cast("int")]).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        "vec_id", "vector")
    solved = blocked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, by inner product."""
    data = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", whole_numbers("embedding").alias("vector"))
    return exact_top_k(data.where("vec_id % 100 = 0"), data)
