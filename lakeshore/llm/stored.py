"""Intermediate tables in the shared folder, and rows named by their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import workspace


class Scratch:
    """Parquet tables written by one run of a job below ``spark.checkpoint.dir``.

    Storing a table cuts its lineage: if executors are lost, later steps start
    from the stored files.  ``drop`` deletes a table that this object wrote, as
    soon as no later step needs it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = workspace(spark, job)
        self._paths: dict[str, str] = {}
        self._count = 0
        # Joins of texts with a selective set of keys filter the texts with a
        # Bloom filter of the keys before they are shuffled, at any size.
        spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")

    def store(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{name}-{self._count}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self, name: str) -> str:
        return self._paths[name]

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def text_hash(text: str = "text") -> Column:
    """With ``doc_id``, names a row by its content, also where ids are NULL or repeat."""
    return F.xxhash64(text_or_empty(text))


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased."""
    return F.translate(text, UPPER, UPPER.lower())


def same_row(docs: DataFrame, named: DataFrame) -> Column:
    """Join condition between documents and ``named(doc_id, text_hash)``."""
    here = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return (here == named["text_hash"]) & docs["doc_id"].eqNullSafe(named["doc_id"])


def selective(keys: DataFrame, column: str) -> DataFrame:
    """``keys`` marked as few, so that the other side of a join is filtered by them
    before it is shuffled; Spark looks for a comparison, and this one always holds."""
    return keys.filter(F.col(column) >= F.lit(-(1 << 63)))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows named by ``dropped(doc_id, text_hash)``."""
    return docs.join(dropped, same_row(docs, dropped), "left_anti")
