"""Distributed batch scoring with a caller's pandas function.

The function receives a pandas DataFrame of the input columns (one Arrow batch)
and returns a pandas Series of scores.  It runs inside an iterator pandas UDF,
so any expensive set-up the function does (loading a model) happens once per
task, not once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def score_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], inputs: Sequence[str],
                  return_type: str, output: str = "score") -> DataFrame:
    """``df`` with column ``output`` = ``fn`` applied to each batch of ``inputs``."""
    names = list(inputs)

    @pandas_udf(return_type)
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield fn(batch)

    return df.withColumn(output, score(F.struct(*[F.col(c).alias(c) for c in names])))
