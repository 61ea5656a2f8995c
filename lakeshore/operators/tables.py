"""Catalog tables, views, SQL functions and parameterized queries.

Thin, explicit uses of Spark's catalog: a stored query result is a Parquet
table (managed, or external when a path is given); a view is a named lazy query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def create_table_as(df: DataFrame, name: str, path: str | None = None, if_not_exists: bool = False,
                    partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store a query result as a table; with ``if_not_exists`` an existing table is kept."""
    writer = df.write.format("parquet").mode("ignore" if if_not_exists else "errorifexists")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a table's rows and schema."""
    writer = df.write.format("parquet").mode("overwrite").option("overwriteSchema", "true")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def create_view(df: DataFrame, name: str, hide: Sequence[str] = ()) -> DataFrame:
    """A named query over ``df`` without the ``hide`` columns, evaluated on every read."""
    df.drop(*hide).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def refresh_materialized(query: DataFrame, path: str) -> DataFrame:
    """A stored query result recomputed in full from all current input."""
    query.write.mode("overwrite").parquet(path)
    return query.sparkSession.read.parquet(path)


def sql_function(spark: SparkSession, name: str, params: str, body: str, returns: str | None = None) -> None:
    """Register a SQL function: ``CREATE TEMPORARY FUNCTION name(params) RETURN body``."""
    ret = f" RETURNS {returns}" if returns else ""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}){ret} RETURN {body}")


def python_function(fn: Callable, return_type: str = "string", deterministic: bool = True):
    """A row-at-a-time Python UDF; keep it out of hot paths (prefer SQL functions)."""
    udf = F.udf(fn, return_type)
    return udf if deterministic else udf.asNondeterministic()


def run_sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run SQL with named parameters bound as ``:name``; identifiers via
    ``IDENTIFIER(:name)``.  Values are bound, never pasted into the text."""
    return spark.sql(query, args=params)


def union_tagged(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Concatenate DataFrames by column name, tagging each row with its source;
    duplicates are kept and missing columns are NULL."""
    out = None
    for label, df in parts.items():
        tagged = df.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
