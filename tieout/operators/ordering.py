"""Distributed running totals, row numbers and exact medians.

An unpartitioned window, or a skewed window partition, runs in a single task. These operators instead
range-partition the rows, sum each partition independently, and accumulate only the partition totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tieout.functions.sql import named_columns
from tieout.operators.joins import broadcast_if_small
from tieout.sources.scratch import materialize


def _range_partition(
    df: DataFrame, weight: str, order_by: Sequence[str | Column], within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return sorted, materialized rows and the cumulative weight (``_before``) preceding each partition of a group.

    Each row is tagged with its partition ID (``_range``) and a monotonically increasing ID (``_place``).
    """
    group_expr = f"struct({', '.join(within)})" if within else "0"
    # Range boundaries are sampled, so materialize the result to give both reads the same partitioning.
    partitioned = materialize(
        df.orderBy(*within, *order_by).select(
            "*",
            *named_columns(
                _group=group_expr,
                _weight=weight,
                _range="spark_partition_id()",
                _place="monotonically_increasing_id()",
            ),
        )
    )
    partition_stats = (
        partitioned.groupBy("_group", "_range")
        .agg(*named_columns(_sum="sum(_weight)", _first_place="min(_place)"))
        .selectExpr(
            "_group",
            "_range",
            "_first_place",
            "sum(_sum) OVER (PARTITION BY _group ORDER BY _range) - _sum AS _before",
            "sum(_sum) OVER (PARTITION BY _group) AS grand_total",
        )
    )
    return partitioned, partition_stats


def with_running_total(
    df: DataFrame,
    weight: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``running_total`` of ``weight`` up to and including each row, and its group's ``grand_total``.

    The ``order_by`` key must be unique within each group. Null is treated as a regular grouping value.
    """
    partitioned, partition_stats = _range_partition(df, weight, order_by, within)
    window_spec = "PARTITION BY _group, _range ORDER BY _place ROWS UNBOUNDED PRECEDING"
    return (
        partitioned.selectExpr("*", f"sum(_weight) OVER ({window_spec}) AS _so_far")
        .join(partition_stats, ["_group", "_range"])
        .selectExpr(*df.columns, "_before + _so_far AS running_total", "grand_total")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``row_no`` column of consecutive row numbers starting at 1.

    Row IDs are consecutive within a partition, so no further shuffle is needed after the sort.
    """
    partitioned, partition_stats = _range_partition(df, "1", order_by, within)
    offsets = materialize(
        partition_stats.selectExpr(
            "_group", "_range", "_before + 1 - _first_place AS _offset"
        )
    )
    joined = partitioned.join(broadcast_if_small(offsets), ["_group", "_range"])
    return joined.selectExpr("_place + _offset AS row_no", *df.columns)


def lower_median(
    frequencies: DataFrame, value_column: str, count_column: str, by: str
) -> DataFrame:
    """Compute the exact lower ``median`` per group from a frequency table with one row per group and value."""
    return (
        with_running_total(frequencies, count_column, [value_column], within=[by])
        .filter("2 * running_total >= grand_total")
        .groupBy(by)
        .agg(*named_columns(median=f"min({value_column})"))
    )
