"""Column profiles and correlations, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
# Deviations below this share of the squares are rounding.
ROUNDING = 1e-13


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Type, count, mean, sample standard deviation, min and max per column.

    All statistics of all columns come from one aggregate over one scan;
    the result is reshaped to one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing (NULL, or NaN for floating columns) and present values per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        col = F.col(f.name)
        missing = col.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(col)
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__missing").alias("missing"),
                (F.col("__rows") - F.col(f"{f.name}__missing")).alias("present"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(rows))


def co_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sums from which the correlation of any two ``columns`` follows, over the rows that have both.

    One row per ordered pair of column numbers ``a`` and ``b``: rows ``n``,
    sums ``sx`` and ``sy``, sums of squares ``sxx`` and ``syy`` and of products
    ``sxy``.  Values are taken relative to the column's minimum, which keeps
    the sums exact enough.  NULL and NaN are missing.  The sums of a batch are
    a few matrix products, so each task sends one small matrix, whatever its
    number of rows.
    """
    values = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(columns)])
    lowest = np.array([x or 0.0 for x in values.agg(*[F.min(c) for c in values.columns]).first()])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, len(lowest), len(lowest)))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float) - lowest
            present = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            total += np.stack([present.T @ present, x.T @ present, present.T @ x, (x * x).T @ present, present.T @ (x * x), x.T @ x])
        a, b = np.indices(total.shape[1:])
        columns = [a.ravel().astype(np.int32), b.ravel().astype(np.int32), *total.reshape(6, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", *SUMS])

    parts = values.mapInArrow(sums, "a int, b int, " + ", ".join(f"{s} double" for s in SUMS))
    return parts.groupBy("a", "b").agg(*[F.sum(s).alias(s) for s in SUMS])


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r for every (left, right) pair, from one set of co-moments.

    Returns ``left_column, right_column, r, pairs``.  r is NULL for fewer than
    two rows with both values or a constant side.  A pair and its mirror share
    the value.
    """
    columns = sorted({c for pair in pairs for c in pair})
    place = {c: i for i, c in enumerate(columns)}
    names = df.sparkSession.createDataFrame([(a, b, *sorted((place[a], place[b]))) for a, b in pairs], "left_column string, right_column string, a int, b int")

    def spread(squares: str, total: str) -> Column:
        """Squared deviations from the mean; what rounding leaves of a constant's is zero."""
        around = F.col(squares) - F.col(total) * F.col(total) / F.col("n")
        return F.when(around > F.col(squares) * ROUNDING, around)

    r = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / F.sqrt(spread("sxx", "sx")) / F.sqrt(spread("syy", "sy"))
    clamped = F.when(F.col("n") > 1, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    # greatest and least pass over NULL.
    checked = F.when(r.isNotNull(), clamped)
    moments = co_moments(df, columns).where("n > 0").select("a", "b", checked.alias("r"), F.col("n").cast("bigint").alias("pairs"))
    return names.join(F.broadcast(moments), ["a", "b"], "left").select("left_column", "right_column", "r", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def value_share_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null values and the share of the most common one.

    The columns are stacked into (column, value) rows, counted with a
    partial aggregation (so a dominant value is pre-counted in every task)
    and summarised per column.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("cv")
    ).select("cv.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )
