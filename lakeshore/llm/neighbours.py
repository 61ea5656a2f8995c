"""Approximate nearest neighbours with random projections and a kd-tree.

A projection on a few Gaussian directions keeps distances up to chance: the
squared projected distance, divided by the squared distance, follows a
chi-square law.  A kd-tree over the projected space splits the vectors into
cells.  A query looks at the nearest cells and vectors first, and stops when a
closer vector would, with the wanted confidence, have been projected nearer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch
from lakeshore.sources.tables import read_table

DIRECTIONS = 8  # even, for the closed form of the chi-square law
CONFIDENCE = 0.98
SAMPLE = 20_000  # vectors that the tree is fitted on; all vectors are put into its cells
CELL_ROWS = 8_000
STEP = 512  # vectors verified between two tests


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays under with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


class CellTree:
    """Median splits of projected points into 2**depth cells."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.splits = depth, []
        self.low = np.full((1 << depth, points.shape[1]), -np.inf)
        self.high = -self.low
        groups = [points]
        for level in range(depth):
            width, halves = 1 << (depth - level), []
            for cell, group in enumerate(groups):
                axis = int(np.ptp(group, axis=0).argmax()) if len(group) else 0
                value = float(np.median(group[:, axis])) if len(group) else 0.0
                self.splits.append((axis, value))
                middle = cell * width + width // 2
                self.high[cell * width:middle, axis] = np.minimum(self.high[cell * width:middle, axis], value)
                self.low[middle:(cell + 1) * width, axis] = np.maximum(self.low[middle:(cell + 1) * width, axis], value)
                halves += [group[group[:, axis] <= value], group[group[:, axis] > value]]
            groups = halves

    def cells(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for level in range(self.depth):
            axis, value = np.array(self.splits[(1 << level) - 1:(2 << level) - 1]).T
            cell = 2 * cell + (points[np.arange(len(points)), axis[cell].astype(int)] > value[cell])
        return cell

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from ``point`` to every cell."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(points: pa.Table, queries: pa.Table, k: int, directions: np.ndarray, limit: float) -> pa.Table:
    found = []
    if len(points) and len(queries):
        ids, first = np.unique(points.column("vec_id").to_numpy(), return_index=True)
        vectors = _matrix(points.column("embedding"))[first]
        projected = vectors @ directions
        asked = _matrix(queries.column("embedding"))
        for query, point, known in zip(queries.column("query_id").to_pylist(), asked, queries.column("reach").to_pylist()):
            gaps = ((projected - point @ directions) ** 2).sum(1)
            order = np.argsort(gaps)
            near, best = np.zeros(0, np.int64), np.zeros(0)
            reach = math.inf if known is None else known
            for at in range(0, len(order), STEP):
                if gaps[order[at]] > limit * reach * reach + 1e-9:
                    break
                some = order[at:at + STEP]
                some = some[ids[some] != query]
                distance = np.sqrt(((vectors[some] - point) ** 2).sum(1))
                near, best = np.concatenate([near, ids[some]]), np.concatenate([best, distance])
                least = np.lexsort((near, best))[:k]
                near, best = near[least], best[least]
                if len(best) == k:
                    reach = min(reach, best[-1])
            found += zip([query] * len(near), near.tolist(), best.tolist())
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, scratch: Scratch, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own
    id.  Nearest by Euclidean distance first, ties by the smaller id.  Vectors
    that are NULL, all zero, hold NULL or non-finite values, or differ in length
    from most others take no part, nor do NULL ids.  Rows that repeat an id and its
    vector count once; a query id with several vectors is searched with the least.
    """
    spark = vectors.sparkSession
    usable = (F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.col("vec_id").isNotNull())

    def clean(df):
        return df.filter(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    shape = clean(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows = shape
    points, asked = (clean(df).filter(F.size("embedding") == size) for df in (vectors, queries))
    directions = np.random.default_rng(seed).standard_normal((size, DIRECTIONS))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    tree = CellTree(_matrix(sample.column(0)) @ directions, max(0, math.ceil(math.log2(rows / CELL_ROWS))) if rows else 0)
    limit = chi_square_quantile(CONFIDENCE, DIRECTIONS)

    def place(batches):
        for batch in batches:
            cells = tree.cells(_matrix(batch.column("embedding")) @ directions) if len(batch) else np.zeros(0, np.int64)
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.int64())], names=[*batch.schema.names, "cell"])

    def other_cells(batches):
        for batch in batches:
            cells = [np.flatnonzero((gaps := tree.gaps(point @ directions)) <= (limit * reach * reach if reach is not None else np.inf)
                                    ).tolist() for point, reach in zip(_matrix(batch.column("embedding")), batch.column("reach").to_pylist())
                     ] if len(batch) else []
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    placed = scratch.store("placed", points.mapInArrow(place, "vec_id long, embedding array<double>, cell long"))
    # A cell that one repeated vector fills is searched in several parts.
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("long").alias("parts"))
    split = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def search(some: DataFrame) -> DataFrame:
        spread = some.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        return split.select("cell", "part", "vec_id", "embedding").groupBy("cell", "part").cogroup(
            spread.select("cell", "part", "query_id", "embedding", "reach").groupBy("cell", "part")).applyInArrow(
                lambda a, b: _nearest(a, b, k, directions, limit), "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    single = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    home = single.mapInArrow(place, "vec_id long, embedding array<double>, cell long").withColumnRenamed("vec_id", "query_id")
    home = scratch.store("home", home)
    near = scratch.store("near", ranked(search(home.withColumn("reach", F.lit(None).cast("double")))))
    reach = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("reach"))
    further = home.join(reach, "query_id", "left").mapInArrow(
        other_cells, "query_id long, embedding array<double>, cell long, reach double, cells array<long>")
    further = further.select("query_id", "embedding", "reach", F.col("cell").alias("home"), F.explode("cells").alias("cell"))
    more = search(further.filter("cell <> home"))
    return ranked(near.drop("rank").unionByName(more)).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10, Scratch(spark, "neighbours"))
