"""Merge delivered rows into stored tables, and compare tables by key.

Each join first tries to broadcast the delivered keys, so that a small delivery costs a scan of the stored
table but no shuffle of it.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.aggregates import only_if
from tieout.functions.sql import all_of, first_label, literal, named
from tieout.operators.joins import broadcast_if_small, is_small
from tieout.operators.range_digests import row_digest, without_equal_ranges


def one_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], last: bool
) -> DataFrame:
    """The first or last row of each key. As an aggregate, it thins out a hot key before the shuffle."""
    values = [column for column in rows.columns if column not in key]
    winner = f"{'max_by' if last else 'min_by'}(struct({', '.join(values)}), struct({', '.join(order)}))"
    return (
        rows.groupBy(*key)
        .agg(*named(_winner=winner))
        .selectExpr(
            *(
                column if column in key else f"_winner.{column} AS {column}"
                for column in rows.columns
            )
        )
    )


def narrow_to(stored: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop the stored rows whose key is not in ``wanted``, if that takes no shuffle; else keep them all."""
    keys = wanted.select(key)
    return (
        stored.join(keys.hint("broadcast"), key, "left_semi")
        if is_small(keys)
        else stored
    )


def unseen(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose key ``stored`` does not hold yet."""
    return batch.join(
        narrow_to(stored.select(key), batch, key), key, "left_anti"
    ).selectExpr(*batch.columns)


def upsert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``stored`` with each row of ``batch`` added or put in the place of the row with its key."""
    return stored.join(
        broadcast_if_small(batch.select(key)), key, "left_anti"
    ).unionByName(batch)


def changed_columns(left: str, right: str, columns: Iterable[str]) -> str:
    """The names of the fields in which two structs differ, comma-separated; null if there are none."""
    names = (
        only_if(literal(column), f"NOT {left}.{column} <=> {right}.{column}")
        for column in columns
    )
    return f"nullif(concat_ws(',', {', '.join(names)}), '')"


def table_diff(
    expected: DataFrame,
    actual: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    both_ways: bool = True,
) -> DataFrame:
    """The keys on which two tables differ, with the ``difference`` and any ``changed_columns``.

    A key is ``MISSING`` from ``actual``, ``UNEXPECTED`` in it (looked for only ``both_ways``) or ``CHANGED``.
    Null equals null. Further columns of ``expected`` are kept.

    A comparison ``both_ways`` first scans the tables for the key ranges that differ, and joins only those.
    """
    if both_ways:
        expected, actual = without_equal_ranges(expected, actual, key, compared)
    values = f"struct({', '.join(compared)})"
    kept = [column for column in expected.columns if column not in (*key, *compared)]
    paired = expected.selectExpr(*key, *kept, f"{values} AS _expected").join(
        actual.selectExpr(
            *(f"{column} AS _{column}" for column in key), f"{values} AS _actual"
        ),
        F.expr(all_of(f"{column} <=> _{column}" for column in key)),
        "full" if both_ways else "left",
    )
    changes = changed_columns("_expected", "_actual", compared)
    return paired.filter("NOT _expected <=> _actual").selectExpr(
        *(f"coalesce({column}, _{column}) AS {column}" for column in key),
        *kept,
        first_label(
            MISSING="_actual IS NULL",
            UNEXPECTED="_expected IS NULL",
            otherwise="CHANGED",
        )
        + " AS difference",
        only_if(changes, "_expected IS NOT NULL AND _actual IS NOT NULL")
        + " AS changed_columns",
    )


def count_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    compared: Sequence[str],
    unshared: Sequence[DataFrame] = (),
) -> DataFrame:
    """One row: the ``distinct_key_count`` of ``after``, and the ``changed_count`` of keys whose rows differ.

    The keys of ``after`` are shuffled to be counted. Beyond that, only the key ranges that differ are, and of
    those only a key and a 64-bit digest for each row. See :func:`without_equal_ranges` for ``unshared``.
    """
    digest = row_digest(compared)
    old, new = without_equal_ranges(before, after, [key], compared, unshared)
    changed = (
        old.selectExpr(key, f"{digest} AS old", "NULL AS new")
        .union(new.selectExpr(key, "NULL", digest))
        .groupBy(key)
        .agg(*named(is_same="min(old) <=> min(new) AND max(old) <=> max(new)"))
        .filter("NOT is_same")
    )
    keys = (
        after.select(key)
        .distinct()
        .selectExpr("false AS is_change")
        .union(changed.selectExpr("true"))
    )
    return keys.agg(
        *named(
            distinct_key_count="count_if(NOT is_change)",
            changed_count="count_if(is_change)",
        )
    )
