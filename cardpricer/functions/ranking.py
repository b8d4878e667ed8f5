"""Exact order statistics without sorting whole groups in one task.

``values_at_ranks`` finds, per group, the value at given 1-based positions of
the ascending order. It first collapses each group to a histogram of distinct
values (a partial aggregate, so a hot group is combined map-side), then walks
the histogram with a running count. A group's work is bounded by its number of
distinct values, not by its number of rows.

``global_row_number`` numbers the rows of a whole table consecutively in a
given order, with each range partition numbered by its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_of_quantile(n: Column, percent_num: int, percent_den: int = 100) -> Column:
    """Position ``ceil(q * n)`` (at least 1) for ``q = percent_num / percent_den``, exactly."""
    pos = F.floor((n * F.lit(percent_num) + F.lit(percent_den - 1)) / F.lit(percent_den)).cast("bigint")
    return F.greatest(pos, F.lit(1).cast("bigint"))


def values_at_ranks_from_counts(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    ranks: dict[str, Callable[[Column], Column]],
    count_name: str = "n",
) -> DataFrame:
    """Per group of ``keys`` in a histogram of (value, count) rows: the total count
    and, for each name in ``ranks``, the value at position ``ranks[name](n)`` of
    the ascending order (null when the group is empty)."""
    keys = list(keys)
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = hist.select(
        *keys,
        value,
        F.col(count).alias("_c"),
        F.sum(count).over(running).alias("_cum"),
        F.sum(count).over(by_group).alias("_n"),
    )
    n = F.col("_n")
    return walked.groupBy(*keys).agg(
        F.first(n).cast("bigint").alias(count_name),
        *[
            F.min(F.when((F.col("_c") > 0) & (F.col("_cum") >= fn(n)), F.col(value))).alias(name)
            for name, fn in ranks.items()
        ],
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: dict[str, Callable[[Column], Column]],
    count_name: str = "n",
) -> DataFrame:
    """Per group of ``keys``: the row count and, for each name in ``ranks``, the value
    at position ``ranks[name](n)`` of the ascending order of non-null ``value``.

    Null key values form their own group. Rows with a null value are ignored.
    """
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    return values_at_ranks_from_counts(hist, keys, value, "_count", ranks, count_name)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the total order ``order``.

    The order must be a strict total order (no ties). Rows are range
    partitioned and numbered within their partition; per-partition counts
    (one row per partition) give each partition's offset. The partitioned
    input is checkpointed so both uses see the same partition assignment.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("int"))
        .drop("_pid", "_local", "_offset")
    )
