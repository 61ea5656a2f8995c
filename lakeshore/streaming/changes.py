"""Streams over a change table.

The change table is append-only and partitioned by version, so a file stream
over it sees each committed version once.  Consumers that cannot handle row
updates or deletes can forward only new row images.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.history import load_changes
from lakeshore.streaming.runner import run_available


def change_stream(spark: SparkSession, changes_path: str, start: int = 1) -> DataFrame:
    """Change rows from version ``start`` on, as a stream."""
    schema = load_changes(spark, changes_path).schema
    stream = spark.readStream.schema(schema).parquet(changes_path)
    return stream.withColumn("_commit_version", F.col("_commit_version").cast("long")).filter(
        F.col("_commit_version") >= start)


def stream_changes_to(spark: SparkSession, changes_path: str, tables: str, start: int = 1,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Copy the change stream into a sink table; a rerun adds only new versions."""
    stream = change_stream(spark, changes_path, start)
    if columns:
        stream = stream.select(*columns)
    run_available(stream, f"{tables}/_checkpoint", sink=f"{tables}/rows")
    return spark.read.parquet(f"{tables}/rows")


def new_images(stream: DataFrame) -> DataFrame:
    """Only inserts and update post-images; deletes and pre-images are dropped."""
    return stream.filter(F.col("_change_type").isin("insert", "update_postimage"))


def stream_new_images_to(spark: SparkSession, changes_path: str, tables: str, columns: Sequence[str],
                         start: int = 1) -> DataFrame:
    stream = new_images(change_stream(spark, changes_path, start)).select(*columns)
    run_available(stream, f"{tables}/_checkpoint", sink=f"{tables}/rows")
    return spark.read.parquet(f"{tables}/rows")
