"""Filter a large table by a batch of keys, using predicate pushdown to avoid a full scan.

A join alone scans the whole table, so the keys are first covered by a few ranges, split at the widest gaps between
them. Spark pushes the range predicates down to Parquet, which uses min/max statistics to skip row groups and pages
in the gaps. This helps when the files are sorted or nearly sorted by the column, and it never changes the result.
"""

from datetime import date
from functools import cached_property
from itertools import pairwise, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import all_of, any_of, literal
from tieout.operators.joins import broadcast_if_small, union_all
from tieout.sources.scratch import materialize

# With many more ranges, Spark's generated code for the filter becomes too large for the JVM to compile.
MAX_RANGES = 32
_SAMPLE_KEYS = 4096
_MAX_PREFIX_CHARS = 64

Key = str | int | date
KeyRange = tuple[Key, Key]


class KeyRanges(NamedTuple):
    """Sorted, inclusive ``spans`` covering all keys except nulls and invalid UTF-8, which cannot be literal bounds."""

    spans: list[KeyRange]
    has_null: bool
    has_malformed: bool

    def admit(self, column: str) -> str:
        """Build a SQL predicate that matches every key, nested as a binary search to limit comparisons per row."""

        def exclude_gaps(spans: list[KeyRange]) -> str:
            if len(spans) == 1:
                return "true"
            lower = spans[: len(spans) // 2]
            upper = spans[len(spans) // 2 :]
            below_gap = f"{column} <= {literal(lower[-1][1])}"
            above_gap = f"{column} >= {literal(upper[0][0])}"
            return f"({below_gap} AND {exclude_gaps(lower)} OR {above_gap} AND {exclude_gaps(upper)})"

        predicates = [f"{column} IS NULL"] * self.has_null + [
            f"NOT is_valid_utf8({column})"
        ] * self.has_malformed
        if self.spans:
            first = literal(self.spans[0][0])
            last = literal(self.spans[-1][1])
            predicates.append(
                f"{column} >= {first} AND {column} <= {last} AND {exclude_gaps(self.spans)}"
            )
        return any_of(predicates)


def _keys_to_ordinals(keys: list[Key]) -> list[int]:
    """Map keys to integers that reflect the distances between them.

    Strings are encoded as mixed-radix numbers, using the characters seen at each position as its digits.
    """
    if not isinstance(keys[0], str):
        return [key.toordinal() if isinstance(key, date) else key for key in keys]
    ordinals = [0] * len(keys)
    for characters in zip_longest(
        *(key[:_MAX_PREFIX_CHARS] for key in keys), fillvalue=""
    ):
        digits = {
            character: digit for digit, character in enumerate(sorted(set(characters)))
        }
        ordinals = [
            ordinal * len(digits) + digits[character]
            for ordinal, character in zip(ordinals, characters)
        ]
    return ordinals


def _merge_ranges(spans: list[KeyRange]) -> list[KeyRange]:
    """Merge disjoint ranges into at most ``MAX_RANGES``, preserving only the widest gaps."""
    spans = sorted(spans)
    if len(spans) <= MAX_RANGES:
        return spans
    bounds = _keys_to_ordinals([bound for span in spans for bound in span])
    indices_by_gap = sorted(
        range(1, len(spans)),
        key=lambda index: bounds[2 * index - 1] - bounds[2 * index],
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(spans)]
    return [
        (spans[start][0], spans[stop - 1][1]) for start, stop in pairwise(split_points)
    ]


def compute_key_ranges(keys: DataFrame) -> KeyRanges:
    """Compute ranges that cover every string, integer or date in the first column of ``keys``.

    Each iteration extends the ranges with a bounded sample of the uncovered keys, until none remain. About 1% stay
    uncovered after each iteration, and a few outliers among millions of keys get their own ranges.
    """
    column = keys.columns[0]
    ranges = KeyRanges([], has_null=False, has_malformed=False)
    is_valid = f"coalesce(is_valid_utf8(STRING({column})), true)"
    while True:
        uncovered = keys.filter(f"{ranges.admit(column)} IS NOT TRUE").selectExpr(
            f"IF({is_valid}, {column}, NULL)", is_valid
        )
        sample = (
            uncovered.toDF("key", "is_valid")
            .distinct()
            .orderBy(F.xxhash64("key"))
            .limit(_SAMPLE_KEYS)
            .collect()
        )
        ranges = KeyRanges(
            _merge_ranges(
                ranges.spans
                + [(value, value) for value, _ in sample if value is not None]
            ),
            ranges.has_null or (None, True) in sample,
            ranges.has_malformed or (None, False) in sample,
        )
        if len(sample) < _SAMPLE_KEYS:
            return ranges


class KeySet:
    """Distinct keys from one or more DataFrames, materialized for repeated null-safe lookups."""

    def __init__(self, first: DataFrame, *others: DataFrame):
        self._names = [f"_key_{index}" for index in range(len(first.columns))]
        self.keys = materialize(
            union_all(keys.toDF(*self._names) for keys in (first, *others)).distinct()
        )

    @cached_property
    def ranges(self) -> KeyRanges:
        return compute_key_ranges(self.keys)

    def _join(self, df: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
        join_condition = all_of(
            f"{column} <=> {name}"
            for column, name in zip(columns, self._names, strict=True)
        )
        return df.join(broadcast_if_small(self.keys), F.expr(join_condition), how)

    def among(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` match a key, pruning the scan by the first column's key ranges."""
        return self._join(
            df.filter(self.ranges.admit(columns[0])), columns, "left_semi"
        )

    def apart_from(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` do not match any key."""
        return self._join(df, columns, "left_anti")


def filter_by_keys(df: DataFrame, **keys_by_column: KeySet) -> DataFrame:
    """Return the rows where any named column matches its key set, without duplicating rows that match several."""
    matched_dfs = []
    for column, key_set in keys_by_column.items():
        matched_dfs = [
            *(key_set.apart_from(matched, column) for matched in matched_dfs),
            key_set.among(df, column),
        ]
    return union_all(matched_dfs)
