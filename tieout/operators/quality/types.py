"""Check that staged amount and rate columns are decimals with the expected precision and scale."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.money import MONEY_TYPE, RATE_TYPE
from tieout.functions.sql import literal, named_columns, inline_rows
from tieout.operators.joins import union_all
from tieout.operators.quality.findings import violations
from tieout.operators.staging import AMOUNT_COLUMN_RENAMES, RATE_COLUMNS, amount_columns

DECLARED_TYPES = {
    name: dict.fromkeys(amount_columns(name), MONEY_TYPE.lower())
    | dict.fromkeys(RATE_COLUMNS.get(name, []), RATE_TYPE.lower())
    for name in AMOUNT_COLUMN_RENAMES | RATE_COLUMNS
}
_RANGE_SCHEMA = (
    "STRUCT<value_count: BIGINT, min_value: DECIMAL(24,8), max_value: DECIMAL(24,8)>"
)


def check_staged_types(
    spark: SparkSession, staged_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare expected and actual types per amount and rate column, adding the count, min and max where they match.

    If the column or its table is missing, ``actual_type`` is null and the check fails.
    """

    def check_table(table_name: str) -> DataFrame:
        df = (
            staged_tables[table_name] if table_name in staged_tables else spark.range(0)
        )
        expected_types = DECLARED_TYPES[table_name]
        actual_types = dict(df.dtypes)
        range_exprs = {
            column: (
                f"struct(count({column}), min({column}), max({column}))"
                if actual_types.get(column) == dtype
                else "NULL"
            )
            for column, dtype in expected_types.items()
        }
        result_rows = (
            {
                "column_name": literal(column),
                "expected_type": literal(dtype),
                "actual_type": f"CAST({literal(actual_types.get(column))} AS STRING)",
                "is_passed": str(actual_types.get(column) == dtype),
                "_range": f"CAST(_{column} AS {_RANGE_SCHEMA})",
            }
            for column, dtype in expected_types.items()
        )
        return (
            df.agg(
                *named_columns(
                    _rows="count(*)",
                    **{f"_{column}": expr for column, expr in range_exprs.items()},
                )
            )
            .selectExpr(
                f"{literal(table_name)} AS table_name", inline_rows(*result_rows)
            )
            .selectExpr("* EXCEPT (_range)", "_range.*")
        )

    return union_all(map(check_table, DECLARED_TYPES))


def find_mistyped_columns(
    spark: SparkSession, staged_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the failures from :func:`check_staged_types` as findings, without reading any rows."""
    results_df = check_staged_types(
        spark, {name: df.limit(0) for name, df in staged_tables.items()}
    )
    return violations(
        results_df, "staging", ["table_name", "column_name"], wrong_type="NOT is_passed"
    )
