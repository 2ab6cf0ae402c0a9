"""User code as a column: vectorised Python over Arrow batches.

The slow path, for logic no built-in expression can state.  Only the
named input columns cross into Python, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_python_column(
    df: DataFrame, name: str, fn: Callable[..., pd.Series], inputs: Sequence[str], return_type: str
) -> DataFrame:
    """Add column ``name`` computed by ``fn`` from pandas Series of ``inputs``.

    ``fn`` receives one Series per input column and returns a Series (or,
    for a struct ``return_type``, a DataFrame) of the same length.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))
