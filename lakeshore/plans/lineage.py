"""Lineage reports: what depends on a table or column, where columns come from, and in which order to rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.lineage import build_steps, origins, reachable
from lakeshore.sources.tables import read_table


def _node(side: str, column: bool) -> Column:
    name = F.col(f"{side}_column") if column else F.lit(None).cast("string")
    return F.struct(F.col(f"{side}_table").alias("table_name"), name.alias("column_name"))


def _links(edges: DataFrame, columns: bool) -> DataFrame:
    known = edges.filter("source_column IS NOT NULL AND target_column IS NOT NULL") if columns else edges
    return known.select(_node("source", columns).alias("source"), _node("target", columns).alias("target")).filter(
        ~F.col("source").eqNullSafe(F.col("target"))).distinct()


def _as_text(links: DataFrame) -> DataFrame:
    """Nodes as JSON text, since NULL columns of a struct never join."""
    return links.select(*[F.to_json(c, {"ignoreNullFields": "false"}).alias(c) for c in links.columns])


def _named(node: str) -> Column:
    return F.from_json(node, "table_name string, column_name string")


def lineage_impact(spark: SparkSession, tables_dir: str, table: str | None = None, column: str | None = None) -> DataFrame:
    """Every table and column made from a given one, directly or over any number of steps.

    Returns ``start_table, start_column, table_name, column_name, steps``; tables have no
    column name.  A table stands for itself and all its columns.  Without ``table``, all
    tables that are made from no other are followed, to see what each raw table feeds.
    """
    edges = read_table(spark, tables_dir, "lineage_edges")
    tables, columns = _links(edges, False), _links(edges, True)
    every = tables.unionByName(columns)
    nodes = every.select(F.col("source").alias("node")).union(every.select("target")).distinct()
    if table is not None:
        chosen = nodes.filter(F.col("node.table_name") == table)
        if column is not None:
            chosen = chosen.filter(F.col("node.column_name") == column)
        starts = chosen.select(F.struct(F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name")).alias("start"), "node")
    else:
        raw = origins(_as_text(tables)).select(_named("node").alias("start"))
        starts = raw.join(nodes, F.col("start.table_name") == F.col("node.table_name")).select("start", "node")
    found = reachable(_as_text(every), _as_text(starts))
    return found.select(_named("start").alias("s"), _named("node").alias("n"), "steps").select(
        F.col("s.table_name").alias("start_table"), F.col("s.column_name").alias("start_column"), "n.*", "steps")


def column_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw columns behind every derived column, however many steps lie between."""
    links = _as_text(_links(read_table(spark, tables_dir, "lineage_edges"), True))
    raw = origins(links)
    found = reachable(links, raw.select(F.col("node").alias("start"), "node"))
    return found.select(_named("node").alias("n"), _named("start").alias("s")).select(
        "n.*", F.col("s.table_name").alias("origin_table"), F.col("s.column_name").alias("origin_column"))


def table_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which step each table can be refreshed, and the circle of tables it has to be refreshed with."""
    edges = read_table(spark, tables_dir, "lineage_edges")
    steps = build_steps(edges.select(F.col("source_table").alias("source"), F.col("target_table").alias("target")).distinct())
    return steps.select(F.col("node").alias("table_name"), "step", "circle")
