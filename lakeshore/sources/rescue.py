"""Rescued-data reads of typed input.

Typed files (Parquet) already carry a type per column.  Reading them against a
declared schema keeps the declared columns whose stored type matches and moves
every mismatching value into ``_rescued_data`` instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rescue_typed(df: DataFrame, declared: str | StructType, passthrough: Sequence[str] = (),
                 ignore: Sequence[str] = ()) -> DataFrame:
    """Columns ``passthrough`` + declared + ``_rescued_data``.

    A declared column whose stored type differs is NULL in the output and its
    non-NULL value is kept as ``{"name": value}`` in ``_rescued_data``;
    undeclared stored columns (other than ``passthrough`` and ``ignore``) are
    rescued the same way.  Declared columns absent from the input are NULL.
    NULL stored values are not rescued; a row with nothing rescued gets NULL.
    """
    schema = declared if isinstance(declared, StructType) else StructType.fromDDL(declared)
    stored = {f.name: f.dataType for f in df.schema.fields}
    typed, misfits = [], []
    for field in schema.fields:
        if field.name not in stored:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            typed.append(F.col(field.name))
        else:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            misfits.append(field.name)
    declared_names = {f.name for f in schema.fields}
    misfits += [c for c in df.columns
                if c not in declared_names and c not in passthrough and c not in ignore]
    if misfits:
        js = F.to_json(F.struct(*[F.col(c) for c in misfits]))
        rescued = F.when(js != F.lit("{}"), js)
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*passthrough, *typed, rescued.alias("_rescued_data"))
