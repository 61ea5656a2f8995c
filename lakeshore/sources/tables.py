"""Access to the stored input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns and filters are pruned and
    pushed into the Parquet scan by the optimizer.

    Calendar dates and text timestamps are UTC throughout, so the session time
    zone is pinned to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages start from the stored files,
    so a lost executor does not force recomputation of earlier stages.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
