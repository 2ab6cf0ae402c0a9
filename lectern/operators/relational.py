"""Relational building blocks: size-checked broadcasts, top-k, views."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

# Largest lookup table that may be replicated to every executor: this many
# bytes, and never more than this many rows.  Larger ones are joined with a
# shuffle instead.
BROADCAST_BYTES = 64 << 20
BROADCAST_ROW_LIMIT = 2_000_000


def _value_bytes(df: DataFrame, field: StructField) -> Column:
    """About how many bytes a value takes in a row."""
    value = df[f"`{field.name}`"]
    kind = field.dataType
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StringType):
        size = F.octet_length(F.array_join(value, "")) + 8 * F.size(value)
    elif isinstance(kind, (ArrayType, MapType)):
        size = 8 * F.size(value)
    elif isinstance(kind, StructType):
        size = F.octet_length(F.to_json(value))
    else:
        size = F.lit(0)
    return F.coalesce(size, F.lit(0)) + 8


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven to hold at most ``max_bytes``.

    Looks at no more rows than could fit, so the check stays cheap on a large
    table.
    """
    limit = min(BROADCAST_ROW_LIMIT, max_bytes // 8)
    sizes = df.select(sum((_value_bytes(df, f) for f in df.schema.fields), F.lit(0)).cast("long").alias("bytes"))
    rows, size = sizes.limit(limit + 1).agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return rows <= limit and size <= max_bytes


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join when its size is proven small.

    Otherwise the DataFrame is returned unchanged and Spark plans a shuffle
    join, with adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


# A key is hot when it holds more than one row in this many.
HOT_SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str | list[str], count: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key and the number of its rows in ``count``.

    Fewer than a thousand keys can each hold over a thousandth of all rows.
    Those are broadcast, so their rows stay where they are; the rows of the
    other keys are shuffled.  NULL is a key like any other.  ``count`` is
    left out of the result.
    """
    keys = [key] if isinstance(key, str) else key
    total = table.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    named = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    hot = F.broadcast(named.where(F.col(count) * HOT_SHARE > total).drop(count))
    others = named.where(F.col(count) * HOT_SHARE <= total).drop(count)
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    cold = rows.join(hot, same, "left_anti").join(others, same, "left")
    return rows.join(hot, same).unionByName(cold).drop(*[f"_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order``.

    Rows receive consecutive positions 1..k (ties must be broken by
    ``order``).  Spark plans this as a partial per-partition group limit
    before the shuffle and a final one after it, so even a group holding a
    large share of the rows sends only ``k`` rows per input partition to
    the final sort.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL in this session, replacing any earlier view."""
    df.createOrReplaceTempView(name)
    return df


def global_index(df: DataFrame, order_col: str, index_col: str = "index") -> DataFrame:
    """Number the rows 0, 1, 2, ... by ``order_col`` ascending, without a global window.

    The table is range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from a prefix sum over the (few) partition
    counts, which is broadcast back.  No task holds more than one range.
    """
    local_bits = 33
    ranged = df.repartitionByRange(F.col(order_col)).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("__id", F.monotonically_increasing_id()).withColumns(
        {
            "__part": F.shiftright(F.col("__id"), local_bits),
            "__pos": F.col("__id").bitwiseAND(F.lit((1 << local_bits) - 1)),
        }
    ).checkpoint(eager=True)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__offset")
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(index_col, F.col("__offset") + F.col("__pos"))
        .drop("__id", "__part", "__pos", "__offset")
    )
