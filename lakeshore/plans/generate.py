"""Synthetic user rows for demonstrations and load tests.

Every value is arithmetic on the row id, so the same ``n`` always gives the
same rows and any engine can reproduce them.  The generator runs distributed
from ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name parts and address streets the generator combines.
FIRST_NAMES = ("Ada", "Bo", "Cy", "Di", "Eli", "Fay", "Gus", "Hal")
LAST_NAMES = ("Moss", "Reed", "Lark", "Fenn", "Hale", "Wren")
STREETS = ("Quarry Ln", "Birchfold Rd", "Tollgate Ave", "Lantern Row")


def generate_users(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """``n`` users: id, names, email, address, creation date, a 0/1 code and a 0-10 bucket."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)

    def pick(values, k):
        return F.element_at(F.array(*[F.lit(v) for v in values]), (F.col("id") * k % len(values) + 1).cast("int"))

    first, last = pick(FIRST_NAMES, 7), pick(LAST_NAMES, 11)
    return ids.select(
        F.col("id"),
        first.alias("firstname"),
        last.alias("lastname"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat((F.col("id") % 9000 + 10).cast("string"), F.lit(" "), pick(STREETS, 5)).alias("address"),
        F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 7919 % 31536000).alias("creation_date"),
        (F.col("id") % 2).cast("int").alias("gender"),
        (F.col("id") * 13 % 11).cast("int").alias("age_group"),
    )
