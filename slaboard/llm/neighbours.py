"""Approximate nearest neighbours by cross-polytope hashing with exact reranking.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) spreads a vector
evenly; the signed axis nearest to it is its cell. Each of a few tables has its own rotation. A
query visits the cells of its best axes, and every vector found there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slaboard.session import materialize, run_dir, ship_package
from slaboard.sources.tables import read_table

TABLES = 4
AXES = 16
CELLS = 2 * AXES
PROBES = 11  # of a table's 32 cells; embeddings here are spread evenly, which is the hardest case
LEAST_CANDIDATES = 4_000  # cells are visited until they hold this many vectors
BLOCK = 4_096  # vectors of one cell that a task compares at once
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def axis_scores(vectors: np.ndarray) -> np.ndarray:
    """How near each vector is to each signed axis of each table: vectors x tables x cells."""
    width = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(11)
    scores = []
    for _ in range(TABLES):
        x = padded
        for _ in range(3):
            x = hadamard(x * signs.choice([-1.0, 1.0], width))
        scores.append(np.hstack([x[:, :AXES], -x[:, :AXES]]))
    return np.stack(scores, axis=1)


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def top_of_block(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """For each query its ``k`` nearest of the block's other vectors, ties to the smaller id."""
    members = members.sort_by("vec_id").combine_chunks()
    ids, against = members["vec_id"].to_numpy(), matrix(members["x"].combine_chunks())
    names, asked = queries["query_id"].to_numpy(), matrix(queries["x"].combine_chunks())
    found = []
    for start in range(0, len(names), 256):
        scores = asked[start : start + 256] @ against.T
        scores[names[start : start + 256, None] == ids] = -np.inf
        least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        for name, row, low in zip(names[start : start + 256], scores, least, strict=True):
            near = np.flatnonzero((row >= low) & (row > -np.inf))
            near = near[np.argsort(-row[near], kind="stable")[:k]]
            found.append((np.full(len(near), name), ids[near], row[near]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
    return pa.table(columns, schema=_FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, other than itself:
    query_id, rank from 1, vec_id, score. Both inputs have vec_id and embedding.

    Vectors that are null, zero, hold nulls or non-finite numbers, or are not as long as most,
    take no part. Inner products are turned into angles by a further coordinate that brings all
    vectors to the same length. Large cells are compared in blocks, so no vector is left out;
    with few vectors, all cells are visited and the result is exact. ``folder`` is a new folder
    for intermediate tables."""
    spark = vectors.sparkSession
    ship_package(spark)
    fine = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        "x IS NOT NULL AND forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity')) AND exists(x, v -> v <> 0)"
    )
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    sizes = fine(vectors).groupBy(F.size("x").alias("n")).agg(F.count("*").alias("rows"), F.max(norm).alias("norm")).orderBy(F.desc("rows"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = sizes["norm"]

    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch)
            rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(1, keepdims=True), 0))
            own = axis_scores(np.hstack([x, rest])).argmax(2) + np.arange(TABLES) * CELLS
            yield pa.array(list(own.astype(np.int32)), pa.list_(pa.int32()))

    hashed = materialize(
        fine(vectors).where(F.size("x") == sizes["n"]).withColumn("cells", F.arrow_udf(cells, "array<int>")("x")), f"{folder}/hashed"
    )
    members = hashed.select("vec_id", "x", F.explode("cells").alias("cell"))
    held = np.zeros(TABLES * CELLS, np.int64)
    for cell, n in members.groupBy("cell").count().collect():  # a row for each cell
        held[cell] = n

    def probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch)
            order = np.argsort(-axis_scores(np.hstack([x, np.zeros((len(x), 1))])), axis=2, kind="stable") + np.arange(TABLES)[:, None] * CELLS
            seen = np.cumsum(held[order], axis=2) - held[order]
            visit = ((np.arange(CELLS) < PROBES) | (seen < LEAST_CANDIDATES)) & (held[order] > 0)
            yield pa.array([o[v].astype(np.int32) for o, v in zip(order, visit, strict=True)], pa.list_(pa.int32()))

    asked = fine(queries).where(F.size("x") == sizes["n"]).select(F.col("vec_id").alias("query_id"), "x", F.arrow_udf(probes, "array<int>")("x").alias("cells"))
    blocks = F.array(*[F.lit(int(-(-n // BLOCK))) for n in held])
    part = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    parts = -(-asked.count() // (4 * BLOCK)) or 1  # queries are dealt out too, so both sides of a group are bounded
    left = asked.select("query_id", "x", F.explode("cells").alias("cell"), part("query_id", F.lit(parts)).alias("part"))
    left = left.select("query_id", "x", "cell", "part", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")] - 1)).alias("block"))
    right = members.select("vec_id", "x", "cell", part("vec_id", blocks[F.col("cell")]).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    group = ["cell", "part", "block"]

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        return top_of_block(queries, members, k) if len(queries) and len(members) else _FOUND.empty_table()

    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), run_dir(spark, "neighbours"))
