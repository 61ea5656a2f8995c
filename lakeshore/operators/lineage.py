"""Questions about what was made from what, over a graph of any size.

The graph is a table of links; nodes can be any comparable value.  Every step is a
join whose result is written before the next one starts, so plans stay short and a
lost executor repeats one step at most.  Only a count per step reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeshore.session import workspace


def _stored(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    rows = Observation("rows")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(rows.get["n"])


def _stored_steps(df: DataFrame, path: str, name: str) -> DataFrame:
    """All tables like ``df`` written below ``path``, with the step in each folder's name."""
    return df.sparkSession.read.schema(StructType([*df.schema, StructField(name, IntegerType())])).parquet(path)


def reachable(links: DataFrame, starts: DataFrame, most_steps: int | None = None) -> DataFrame:
    """``start, node, steps`` for every node that ``links(source, target)`` lead to.

    ``starts(start, node)`` names the nodes to begin with; several can share a start.
    All starts are followed at once: each step joins only the pairs found in the
    step before and keeps those not known yet.  So ``steps`` is the shortest way,
    circles end by themselves, and a node is never returned for its own start.
    """
    root = workspace(links.sparkSession, "reachable")
    links, _ = _stored(links.filter("source <> target").distinct(), f"{root}/links")
    newest, found = _stored(starts.select("start", "node").distinct(), f"{root}/pairs/steps=0")
    known = newest
    for steps in count(1):
        if not found or (most_steps is not None and steps > most_steps):
            break
        ahead = newest.join(links, newest["node"] == links["source"]).select("start", F.col("target").alias("node")).distinct()
        newest, found = _stored(ahead.join(known, ["start", "node"], "left_anti"), f"{root}/pairs/steps={steps}")
        known = _stored_steps(newest, f"{root}/pairs", "steps")
    return _stored_steps(newest, f"{root}/pairs", "steps").filter("steps > 0")


def origins(links: DataFrame) -> DataFrame:
    """``node`` of every source that was made from no other node."""
    others = links.filter("source <> target")
    made = others.select(F.col("target").alias("node"))
    return links.select(F.col("source").alias("node")).distinct().join(made, "node", "left_anti")


def circles(links: DataFrame) -> DataFrame:
    """``node, circle`` for nodes that feed each other in a circle; ``circle`` is the smallest of them.

    Nodes that nothing (left) leads to or from are taken off first.  Of the others,
    each learns the smallest node that leads to it.  Those that lead back to that
    node in turn, among nodes that learned the same one, are its circle.  They are
    taken off and the rest starts anew.
    """
    root = workspace(links.sparkSession, "circles")
    left, size = _stored(links.filter("source <> target").select("source", "target").distinct(), f"{root}/links")
    nodes = links.select(F.col("source").alias("node"), F.col("source").alias("circle")).limit(0)
    found = []
    for number in count():
        sources, targets = (left.select(F.col(c).alias("node")).distinct() for c in ("source", "target"))
        inner = left.join(targets.withColumnRenamed("node", "source"), "source", "left_semi").join(
            sources.withColumnRenamed("node", "target"), "target", "left_semi").select("source", "target")
        before, (left, size) = size, _stored(inner, f"{root}/trimmed-{number}")
        if not size:
            break
        if size < before:
            continue
        labels = _smallest_leading(left, f"{root}/labels-{number}")
        ends = left.join(labels.select(F.col("node").alias("source"), F.col("label").alias("a")), "source").join(
            labels.select(F.col("node").alias("target"), F.col("label").alias("b")), "target")
        back = ends.filter("a = b").select(F.col("target").alias("source"), F.col("source").alias("target"))
        heads = labels.filter("node = label").select(F.col("node").alias("start"), "node")
        members = reachable(back, heads).select("node", F.col("start").alias("circle"))
        members = members.unionByName(members.select(F.col("circle").alias("node"), "circle").distinct())
        members, _ = _stored(members, f"{root}/members-{number}")
        found.append(members)
        gone = heads.select("node").unionByName(members.select("node")).distinct()
        rest = left.join(gone.withColumnRenamed("node", "source"), "source", "left_anti").join(
            gone.withColumnRenamed("node", "target"), "target", "left_anti").select("source", "target")
        left, size = _stored(rest, f"{root}/rest-{number}")
    for members in found:
        nodes = nodes.unionByName(members)
    return nodes


def _smallest_leading(links: DataFrame, root: str) -> DataFrame:
    """``node, label``: the smallest node that leads to each, itself included."""
    nodes = links.select(F.col("source").alias("node")).union(links.select("target")).distinct()
    labels, changed = _stored(nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("new")), f"{root}/0")
    for step in count(1):
        sent = labels.filter("new").join(links, labels["node"] == links["source"]).groupBy(F.col("target").alias("node")).agg(F.min("label").alias("sent"))
        better = F.coalesce(F.col("sent") < F.col("label"), F.lit(False))
        after = labels.join(sent, "node", "left").select("node", F.when(better, F.col("sent")).otherwise(F.col("label")).alias("label"), better.alias("new"))
        labels, _ = _stored(after, f"{root}/{step}")
        if labels.filter("new").isEmpty():
            return labels.select("node", "label")


def build_steps(links: DataFrame) -> DataFrame:
    """``node, step, circle`` for every node of ``links``: when it can be made.

    Nodes of a circle are made together.  A step is one more than the last
    step of anything outside the circle that it is made from.
    """
    root = workspace(links.sparkSession, "build_steps")
    grouped, _ = _stored(circles(links), f"{root}/circles")
    nodes = links.select(F.col("source").alias("node")).union(links.select("target")).distinct().join(grouped, "node", "left")
    nodes, _ = _stored(nodes.withColumn("group", F.coalesce("circle", "node")), f"{root}/nodes")
    names = nodes.select("node", "group")
    left = (links.join(names.toDF("source", "a"), "source").join(names.toDF("target", "b"), "target")
            .filter("a <> b").select(F.col("a").alias("source"), F.col("b").alias("target")).distinct())
    left, size = _stored(left, f"{root}/links-0")
    waiting = nodes.select("group").distinct()
    for step in count(1):
        blocked = left.select(F.col("target").alias("group")).distinct()
        ready, _ = _stored(waiting.join(blocked, "group", "left_anti"), f"{root}/steps/step={step}")
        waiting = blocked
        if not size:
            break
        rest = left.join(ready.withColumnRenamed("group", "source"), "source", "left_anti").select("source", "target")
        left, size = _stored(rest, f"{root}/links-{step}")
    return nodes.join(_stored_steps(ready, f"{root}/steps", "step"), "group").select("node", "step", "circle")
