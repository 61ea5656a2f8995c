"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
ROWS_PER_BUCKET = 100_000


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: 0, 1, ... without gaps within each combination of ``groups``.

    A group is cut into hash buckets, whose number follows the row count, so a
    group that holds most rows is numbered by many tasks.  The first number of
    a bucket comes from the counts of the buckets before it.  ``order`` must
    tell rows apart, or tied rows must be interchangeable.  ``df`` is read
    three times and should be a stored table.
    """
    buckets = BUCKETS * (1 + df.count() // (BUCKETS * ROWS_PER_BUCKET))
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    key = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).select(
        *key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*key).orderBy(*order)
    return (cut.withColumn("_at", F.row_number().over(within) - 1)
            .join(starts, key)
            .withColumn(out, (F.col("_start") + F.col("_at")).cast("long"))
            .drop("_bucket", "_start", "_at"))
