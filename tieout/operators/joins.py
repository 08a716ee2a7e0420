"""Join helpers that handle skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns

# Compared with the compressed file size; the in-memory size is several times larger.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# Observations that are valid for at most this many days are exploded into one row per day.
_MAX_SHORT_SPAN_DAYS = 7


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for the table is within the broadcast limit."""
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise fall back to a shuffle join."""
    return table.hint("broadcast") if is_broadcastable(table) else table


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row, which keeps a report's fixed groups when ``rows`` is empty without affecting totals."""
    null_row = rows.sparkSession.range(1, numPartitions=1).drop("id")
    return rows.unionByName(null_row, allowMissingColumns=True)


def join_summary(
    parents: DataFrame, summary: DataFrame, key: str, summary_key: str | None = None
) -> DataFrame:
    """Left-join an aggregate of child rows to their parents.

    The join key is unique on both sides, so there is no skew, and consecutive joins on the same key reuse
    one shuffle of ``parents``.
    """
    summary = summary.withColumnRenamed(summary_key or key, "_key")
    return parents.join(summary, F.expr(f"{key} = _key"), "left").drop("_key")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    table_key: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed on one key or on null, to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle, which an
    aggregate on the join key does not. Adding the key's hash to the join condition forces a shuffle on each
    side, and lets the sort compare integers instead of IDs with a common prefix.
    """
    table = table.withColumnRenamed(table_key or key, "_key")
    return rows.join(
        table, F.expr(f"xxhash64({key}) = xxhash64(_key) AND {key} = _key"), how
    ).drop("_key")


def find_orphans(
    rows: DataFrame, parents: DataFrame, key: str, parent_key: str
) -> DataFrame:
    """Return the rows whose key is null or has no matching parent. ``parent_key`` must be unique."""
    return lookup_join(
        rows, parents.selectExpr(parent_key), key, parent_key, "left_anti"
    )


def _asof_join_broadcast(
    rows: DataFrame, observations: DataFrame, by: str, day: str
) -> DataFrame:
    """Perform an as-of join by broadcasting the observations, each of which is valid until the next one.

    Short intervals are exploded into daily rows, so nearly every row needs only one hash lookup. The few long
    intervals, including the open-ended last one, use a range join. Both broadcast tables are bounded by a
    constant multiple of the observation count.
    """
    intervals = observations.selectExpr(
        "*", "lead(_first - 1) OVER (PARTITION BY _series ORDER BY _first) AS _last"
    )
    is_short = f"coalesce(datediff(_last, _first) < {_MAX_SHORT_SPAN_DAYS}, false)"
    daily_observations = intervals.filter(is_short).selectExpr(
        "_series", "explode(sequence(_first, _last)) AS _day", "_observation AS _of_day"
    )
    in_range = (
        f"{by} = _series AND {day} >= _first AND ({day} <= _last OR _last IS NULL)"
    )
    return (
        rows.join(
            daily_observations.hint("broadcast"),
            F.expr(f"{by} = _series AND {day} = _day"),
            "left",
        )
        .drop("_series")
        .join(
            intervals.filter(f"NOT {is_short}").hint("broadcast"),
            F.expr(in_range),
            "left",
        )
        .selectExpr("*", "coalesce(_of_day, _observation) AS _latest")
    )


def _asof_join_shuffle(
    rows: DataFrame, observations: DataFrame, by: str, day: str
) -> DataFrame:
    """Perform an as-of join by forward-filling observations to each distinct series and day, then joining back.

    The window processes at most two rows per series and calendar day, regardless of skew in ``rows``.
    """
    lookup_keys = rows.select(*named_columns(_series=by, _first=day)).distinct()
    window_spec = "PARTITION BY _series ORDER BY _first, _observation IS NULL ROWS UNBOUNDED PRECEDING"
    latest_by_key = (
        observations.unionByName(lookup_keys, allowMissingColumns=True)
        .filter("_series IS NOT NULL AND _first IS NOT NULL")
        .selectExpr("*", f"last(_observation, true) OVER ({window_spec}) AS _latest")
        .filter("_observation IS NULL")
        .selectExpr("struct(_series, _first) AS _asked", "_latest")
    )
    return lookup_join(
        rows, latest_by_key, f"struct({by} AS _series, {day} AS _first)", "_asked"
    )


def asof_join(
    rows: DataFrame, series: DataFrame, by: str, day: str, series_day: str
) -> DataFrame:
    """Join each row to the latest observation in its series on or before its day, with no lookback limit.

    ``series`` must have one row per ``by`` and ``series_day``. Unmatched rows are kept, with null values.

    If ``series`` is small it is broadcast, and ``rows`` is not shuffled. Otherwise ``rows`` is shuffled
    once, by both series and day, so that a skewed series does not end up in a single task.
    """
    value_columns = [column for column in series.columns if column != by]
    observations = series.select(
        *named_columns(
            _series=by,
            _first=series_day,
            _observation=f"struct({', '.join(value_columns)})",
        )
    )
    join_strategy = (
        _asof_join_broadcast if is_broadcastable(series) else _asof_join_shuffle
    )
    return join_strategy(rows, observations, by, day).selectExpr(
        *rows.columns, "_latest.*"
    )
