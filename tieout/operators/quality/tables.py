"""Validate source tables against the catalog: required columns, accepted values, unique keys and freshness."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if
from tieout.functions.sql import (
    any_of,
    case_when,
    first_matching_label,
    literal,
    named_columns,
    is_in,
    inline_rows,
)
from tieout.operators.joins import union_all
from tieout.sources.catalog import FRESHNESS_HOURS, TABLES, Table
from tieout.sources.tables import Sources


def count_nulls(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """Return one row per column with its ``null_count``, computed in a single scan."""
    unpivot_expr = inline_rows(
        *(
            {"column_name": literal(column), "null_count": f"row_count - {column}"}
            for column in columns
        )
    )
    return df.agg(
        *named_columns(
            row_count="count(*)", **{column: f"count({column})" for column in columns}
        )
    ).selectExpr(f"{literal(table_name)} AS table_name", "row_count", unpivot_expr)


def check_required_columns(sources: Sources) -> DataFrame:
    """Return a not-null check result, pass or fail, for every required column of each source table."""
    null_count_dfs = (
        count_nulls(
            sources[name],
            name,
            [column for column in table.stored_columns if column not in table.optional],
        )
        for name, table in TABLES.items()
    )
    return union_all(null_count_dfs).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "null_count = 0 AS is_passed",
    )


def find_unaccepted_values(sources: Sources) -> DataFrame:
    """Return each non-null value outside its column's accepted values, with its row count."""

    def select_invalid_values(table: Table) -> DataFrame:
        is_invalid = {
            column: f"NOT {is_in(column, values)}"
            for column, values in table.vocabularies.items()
        }
        unpivot_expr = inline_rows(
            *(
                {"column_name": literal(column), "bad_value": value_if(column, expr)}
                for column, expr in is_invalid.items()
            )
        )
        invalid_df = sources[table.name].filter(any_of(is_invalid.values()))
        return invalid_df.selectExpr(
            f"{literal(table.name)} AS table_name", unpivot_expr
        )

    return (
        union_all(map(select_invalid_values, TABLES.values()))
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "bad_value")
        .agg(*named_columns(row_count="count(*)"))
    )


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate non-null values in primary keys and other columns declared unique."""
    keys = [
        (table.name, columns)
        for table in TABLES.values()
        for columns in (table.key_columns, *((column,) for column in table.also_unique))
    ]
    # Nearly every value is shuffled, so tag it with an index instead of table and key names to reduce shuffle size.
    key_value_dfs = (
        sources[name].selectExpr(
            f"{index} AS key_no", f"""concat({", ',', ".join(columns)}) AS key_value"""
        )
        for index, (name, columns) in enumerate(keys)
    )
    return (
        union_all(key_value_dfs)
        .filter("key_value IS NOT NULL")
        .groupBy("key_no", "key_value")
        .agg(*named_columns(row_count="count(*)"))
        .filter("row_count > 1")
        .select(
            *named_columns(
                table_name=case_when(
                    "key_no", {index: literal(key[0]) for index, key in enumerate(keys)}
                ),
                key_name=case_when(
                    "key_no",
                    {
                        index: literal(",".join(key[1]))
                        for index, key in enumerate(keys)
                    },
                ),
            ),
            "key_value",
            "row_count",
        )
    )


def freshness(sources: Sources, checked_at: datetime) -> DataFrame:
    """Compare the age of each table's latest load at ``checked_at`` with its source system's freshness thresholds."""

    def get_latest_load(table: Table) -> DataFrame:
        warn_hours, error_hours = FRESHNESS_HOURS[table.system]
        return sources[table.name].selectExpr(
            f"{literal(table.name)} AS table_name",
            "max(_loaded_at) AS last_loaded_at",
            f"{warn_hours} AS warn_hours",
            f"{error_hours} AS error_hours",
        )

    status_expr = first_matching_label(
        ERROR="age_seconds IS NULL OR age_seconds > error_hours * 3600",
        WARN="age_seconds > warn_hours * 3600",
        otherwise="PASS",
    )
    age_expr = f"(unix_micros({literal(checked_at)}) - unix_micros(last_loaded_at)) * 0.000001BD"
    return union_all(map(get_latest_load, TABLES.values())).selectExpr(
        "table_name",
        "last_loaded_at",
        f"CAST(floor({age_expr}) AS BIGINT) AS age_seconds",
        "warn_hours",
        "error_hours",
        f"{status_expr} AS freshness",
    )


def run_source_checks(sources: Sources) -> DataFrame:
    """Run the not-null, accepted-values and uniqueness checks and return the failures in the findings schema."""

    def to_findings(
        df: DataFrame, check_expr: str, key_expr: str, count_column: str = "row_count"
    ) -> DataFrame:
        return df.filter(f"{count_column} > 0").select(
            *named_columns(
                model_name="table_name",
                check_name=check_expr,
                record_key=f"CAST({key_expr} AS STRING)",
                row_count=count_column,
            )
        )

    return union_all(
        [
            to_findings(
                check_required_columns(sources),
                "concat('null_in:', column_name)",
                "NULL",
                "null_count",
            ),
            to_findings(
                find_unaccepted_values(sources),
                "concat('unaccepted:', column_name)",
                "bad_value",
            ),
            to_findings(
                find_duplicate_keys(sources),
                "concat('repeated:', key_name)",
                "key_value",
            ),
        ]
    )
