"""Small helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def violated(predicate: Column) -> Column:
    """True when a rule predicate is false or NULL."""
    return ~F.coalesce(predicate, F.lit(False))


def source_path() -> Column:
    """Path of the file a row was read from, spelled as in a listing.

    The reader's metadata escapes spaces and other characters.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def fail_if(condition: Column, message: str) -> Column:
    """A predicate that raises ``message`` for any row where ``condition`` holds.

    Used inside ``filter`` so that the check cannot be pruned away with an
    unused column.
    """
    return F.when(F.coalesce(condition, F.lit(False)), F.raise_error(F.lit(message))).otherwise(
        F.lit(True)
    )
