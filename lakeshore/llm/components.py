"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch


def _links(edges: DataFrame) -> DataFrame:
    return edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


EDGES_PER_TASK = 1_000_000


def local_stars(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` with the edges that meet in one task replaced by stars.

    Joins the same nodes with fewer edges and much shorter paths, so that
    ``connected_components`` needs fewer rounds.
    """
    import numpy as np
    import pyarrow as pa

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            top = x
            while root.setdefault(top, top) != top:
                top = root[top]
            while root[x] != top:
                root[x], x = top, root[x]
            return top

        for batch in batches:
            for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = find(u), find(v)
                root[max(a, b)] = min(a, b)
        ends = [find(x) for x in root]
        yield pa.record_batch([np.fromiter(root, np.int64, len(root)), np.array(ends, np.int64)], names=["u", "v"])

    return edges.repartition(1 + edges.count() // EDGES_PER_TASK, "v").mapInArrow(stars, "u long, v long")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)`` that has a link to another;
    the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows.  Both
    keep the graph connected and its edges few, and lead to stars around the
    smallest nodes within a few rounds, also for long chains.  Only a count and
    a checksum of the edges reach the driver.
    """
    current, before, number = scratch.store("links0", _links(edges)), None, 0
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = _links(larger)
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        number += 1
        following = scratch.store(f"links{number}", _links(smaller.unionByName(least.withColumnRenamed("m", "v"))))
        state = tuple(following.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        scratch.drop(f"links{number - 1}")
        if state == before:
            break
        current, before = following, state
    ends = following.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return following.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(ends)
