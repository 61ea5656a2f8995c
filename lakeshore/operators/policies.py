"""Column masks and row filters applied for a reader.

A policy is a function of the reader's groups.  Applying it is a ``filter``
followed by one projection, so it composes with any query and the optimizer
pushes the row filter into the scan.  These are data transformations, not a
security boundary: anyone who can read the files can bypass them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_member(groups: Sequence[str], group: str) -> Column:
    """Whether ``group`` is among the reader's groups (exact match)."""
    return F.array_contains(F.array(*[F.lit(g) for g in groups]).cast("array<string>"), F.lit(group))


@dataclass(frozen=True)
class ColumnMask:
    column: str
    exempt_group: str
    masked: Column  # value shown to readers outside the group

    def apply(self, groups: Sequence[str], data_type=None) -> Column:
        value = F.when(is_member(groups, self.exempt_group), F.col(self.column)).otherwise(self.masked)
        if data_type is not None:
            value = value.cast(data_type)
        return value.alias(self.column)


@dataclass(frozen=True)
class RowFilter:
    exempt_group: str
    predicate: Column  # rows visible to readers outside the group

    def apply(self, groups: Sequence[str]) -> Column:
        return is_member(groups, self.exempt_group) | F.coalesce(self.predicate, F.lit(False))


def apply_policies(df: DataFrame, groups: Sequence[str], masks: Sequence[ColumnMask] = (),
                   filters: Sequence[RowFilter] = ()) -> DataFrame:
    """Row filters first (they test unmasked values), then the column masks."""
    out = df
    for f in filters:
        out = out.filter(f.apply(groups))
    masked = {m.column: m for m in masks}
    cols = [masked[c].apply(groups, df.schema[c].dataType) if c in masked else F.col(c)
            for c in df.columns]
    return out.select(*cols)
