"""Surrogate identity keys assigned on insert.

Keys are ``first + step * monotonically_increasing_id()``: the id packs the
partition number and the row's position within its partition, so every task
numbers its own rows with no shuffle, no single-partition window and nothing
sent to the driver.  Keys are unique and follow the ``start + k * step``
pattern; gaps between partitions are allowed, as for identity columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_key(start: int, step: int, last_issued: int | None) -> int:
    """The smallest key of the pattern above ``last_issued`` (or ``start``)."""
    if step <= 0:
        raise ValueError("step must be positive")
    if last_issued is None or last_issued < start:
        return start
    return start + ((last_issued - start) // step + 1) * step


def assign_identity(df: DataFrame, name: str = "id", start: int = 1, step: int = 1,
                    last_issued: int | None = None) -> DataFrame:
    """``df`` with a unique BIGINT key column ``name``."""
    first = first_key(start, step, last_issued)
    key = F.lit(first).cast("long") + F.lit(step).cast("long") * F.monotonically_increasing_id()
    return df.withColumn(name, key)


def last_issued_key(table: DataFrame, name: str = "id") -> int | None:
    """Highest key already issued in ``table`` (one small aggregate)."""
    return table.agg(F.max(name)).first()[0]
