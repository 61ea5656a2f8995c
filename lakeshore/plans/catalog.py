"""Catalog reports: a searchable inventory of tables and columns, and per-recipient share extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import workspace
from lakeshore.sources.tables import read_table

TABLE_ARG = "full_name_arg"
READ_ACTIONS = ("getTable", "getTableCredential")


def table_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events that name a table, with its catalog, schema and name split out."""
    a = read_table(spark, tables_dir, "audit_log")
    name = F.try_element_at("request_params", F.lit(TABLE_ARG))
    parts = F.split(name, r"\.")
    return a.filter(name.isNotNull()).select(
        "event_id", "event_time", F.col("user_identity.email").alias("email"), "action_name", "succeeded",
        F.try_element_at("request_params", F.lit("workspace_id")).alias("workspace_id"),
        F.try_element_at("request_params", F.lit("comment")).alias("comment"),
        name.alias("full_name"),
        F.try_element_at(parts, F.lit(1)).alias("catalog_name"),
        F.try_element_at(parts, F.lit(2)).alias("schema_name"),
        F.try_element_at(parts, F.lit(3)).alias("table_name"),
    )


def table_inventory(events: DataFrame) -> DataFrame:
    """One row per table seen in the log, with activity counts and its latest comment."""
    return events.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action_name").isin(*READ_ACTIONS)).alias("reads"),
        F.count_if(F.col("action_name") == "createTable").alias("creates"),
        F.count_if(F.col("action_name") == "deleteTable").alias("drops"),
        F.max("event_time").alias("last_event_time"),
        F.max_by("comment", F.when(F.col("comment").isNotNull(), F.col("event_time"))).alias("comment"),
    )


def column_inventory(edges: DataFrame, queries: DataFrame) -> DataFrame:
    """``full_name, column_name`` of every column that lineage or past queries name, and of
    their tables with a NULL column.  Queries may spell names in upper case."""
    ends = [edges.select(F.col(f"{side}_table").alias("full_name"), F.col(f"{side}_column").alias("column_name")) for side in ("source", "target")]
    used = queries.select(F.lower("table_name").alias("full_name"), F.lower("column_name").alias("column_name"))
    every = ends[0].union(ends[1]).union(used)
    return every.union(every.select("full_name", F.lit(None).cast("string"))).distinct()


def catalog_search(spark: SparkSession, tables_dir: str, catalog: str | None = None, schema: str | None = None,
                   name_like: str | None = None, comment_like: str | None = None) -> DataFrame:
    """Tables and columns of the inventory, all or those that match.

    ``name_like`` is a pattern for the name of a table or column, or for a table's full
    name; ``comment_like`` one for its comment.  Tables have no ``column_name``; columns no activity.
    """
    tables = table_inventory(table_events(spark, tables_dir)).withColumn("column_name", F.lit(None).cast("string"))
    named = column_inventory(read_table(spark, tables_dir, "lineage_edges"), read_table(spark, tables_dir, "query_log"))
    both = (F.coalesce(tables["full_name"], named["full_name"]), F.coalesce(tables["column_name"], named["column_name"]))
    same = (tables["full_name"] == named["full_name"]) & tables["column_name"].eqNullSafe(named["column_name"])
    parts = F.split(both[0], r"\.")
    found = tables.join(named, same, "full_outer").select(
        both[0].alias("full_name"), *[F.try_element_at(parts, F.lit(i)).alias(c) for i, c in enumerate(("catalog_name", "schema_name", "table_name"), 1)],
        both[1].alias("column_name"), "comment", "events", "reads", "creates", "drops", "last_event_time")
    if catalog:
        found = found.filter(F.col("catalog_name") == catalog)
    if schema:
        found = found.filter(F.col("schema_name") == schema)
    if name_like:
        own = F.coalesce("column_name", "table_name")
        found = found.filter(own.like(name_like) | (F.col("column_name").isNull() & F.col("full_name").like(name_like)))
    if comment_like:
        found = found.filter(F.col("comment").like(comment_like))
    return found


DEFAULT_SHARE = {"orders": "shop_orders", "customers": "shop_customers", "usage": "billing_usage"}


def share_extract(spark: SparkSession, tables_dir: str, recipient: str = "partner",
                  tables: dict[str, str] | None = None) -> DataFrame:
    """Each chosen table written as its own extract under its alias for one
    recipient; returns the row count of every extract, counted while writing."""
    tables = tables or DEFAULT_SHARE
    root = f"{workspace(spark, 'share_extract')}/{recipient}"
    report = []
    for alias, name in tables.items():
        seen = Observation(f"share_{alias}")
        read_table(spark, tables_dir, name).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite").parquet(f"{root}/{alias}")
        report.append((recipient, alias, name, f"{root}/{alias}", int(seen.get["rows"])))
    return spark.createDataFrame(report, "recipient string, alias string, source_table string, "
                                         "path string, rows long").drop("path")
