"""Control totals: sums and counts that reconcile each layer with its upstream data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tieout.functions.aggregates import total
from tieout.functions.money import zero_if_null
from tieout.functions.sql import literal, named_columns, inline_rows
from tieout.operators.joins import union_all
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.staging import amount_columns
from tieout.policy import Policy
from tieout.sources.tables import Sources

_IS_CONSERVED = "abs(source_value - mart_value) <= 0.01 AS is_conserved"


def find_row_count_mismatches(
    actual: Mapping[str, DataFrame], expected: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a finding for each ``actual`` table whose row count differs from the same-named ``expected`` table."""
    weighted_dfs = (
        tables[name].selectExpr(f"{literal(name)} AS model_name", f"{weight} AS weight")
        for tables, weight in ((actual, 1), (expected, -1))
        for name in actual
    )
    return (
        union_all(weighted_dfs)
        .groupBy("model_name")
        .agg(
            *named_columns(
                check_name="'row_count_differs'",
                record_key="CAST(NULL AS STRING)",
                row_count="abs(sum(weight))",
            )
        )
        .filter("row_count > 0")
    )


def amount_totals(staged_df: DataFrame, table_name: str) -> DataFrame:
    """Return the null count, negative count and sum for each amount column of a staged table."""
    agg_exprs = {
        column: (
            f"named_struct('null_count', count_if({column} IS NULL), "
            f"'negative_count', count_if({column} < 0), 'control_total', {total(column)})"
        )
        for column in amount_columns(table_name)
    }
    unpivot_expr = inline_rows(
        *({"column_name": literal(column), "measures": column} for column in agg_exprs)
    )
    return (
        staged_df.agg(*named_columns(row_count="count(*)", **agg_exprs))
        .selectExpr("row_count", unpivot_expr)
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            "column_name",
            "row_count",
            "measures.*",
        )
    )


def model_totals(
    models: Mapping[str, DataFrame],
    control_columns: Mapping[str, str],
    key_audit_df: DataFrame,
) -> DataFrame:
    """Return one row per model with its control total and its key counts from ``key_audit_df``."""
    total_dfs = (
        models[name].selectExpr(
            f"{literal(name)} AS model_name",
            "count(*) AS row_count",
            f"count_if({column} IS NULL) AS null_count",
            f"{total(column)} AS control_total",
        )
        for name, column in control_columns.items()
    )
    key_counts_df = key_audit_df.groupBy("model_name").agg(
        *named_columns(
            driving="sum(driving_key_count)",
            differing="count_if(check_name IN ('key_lost', 'key_invented'))",
        )
    )
    return (
        union_all(total_dfs)
        .join(key_counts_df, "model_name", "left")
        .selectExpr(
            "model_name",
            "row_count",
            "coalesce(driving, 0) AS source_key_count",
            "coalesce(differing, 0) AS key_difference_count",
            "null_count",
            "control_total",
        )
    )


def compute_conservation_totals(
    sources: Sources, marts: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Compare six control totals before and after the transformations that should preserve them."""

    def compute_measures(
        value_column: str, df: DataFrame, **agg_exprs: str
    ) -> DataFrame:
        unpivot_expr = inline_rows(
            *(
                {"measure_name": literal(name), value_column: zero_if_null(name)}
                for name in agg_exprs
            )
        )
        return df.agg(*named_columns(**agg_exprs)).selectExpr(unpivot_expr)

    as_of = literal(policy.as_of)
    payments_df = marts["payment_reconciliation"]
    daily_measures = (
        "invoice_count",
        "capture_count",
        "valued_capture_amount_eur",
        "exception_count",
    )
    measure_dfs = [
        compute_measures(
            "before",
            sources["financial_events"].filter(IS_CAPTURE),
            payment_rows="count(*)",
        ),
        compute_measures("after", payments_df, payment_rows="count(*)"),
        compute_measures("before", sources["settlements"], settlement_rows="count(*)"),
        compute_measures(
            "after", marts["settlement_reconciliation"], settlement_rows="count(*)"
        ),
        compute_measures(
            "before",
            sources["invoices"].filter(f"invoice_date <= {as_of}"),
            invoice_count="count(*)",
        ),
        compute_measures(
            "before",
            payments_df.filter(f"capture_date <= {as_of}"),
            capture_count="count(*)",
            valued_capture_amount_eur="sum(capture_amount_eur)",
        ),
        compute_measures(
            "before", marts["reconciliation_exceptions"], exception_count="count(*)"
        ),
        compute_measures(
            "after",
            marts["finance_daily"],
            **{name: f"sum({name})" for name in daily_measures},
        ),
    ]
    return (
        union_all(measure_dfs, fill_missing=True)
        .groupBy("measure_name")
        .agg(*named_columns(source_value="max(before)", mart_value="max(after)"))
        .selectExpr("*", _IS_CONSERVED)
    )


def adjust_conservation_totals(
    stored_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Update stored :func:`compute_conservation_totals` results: subtract removed rows' totals and add new rows' totals."""
    negated_df = removed_df.selectExpr(
        "measure_name", "-source_value AS source_value", "-mart_value AS mart_value"
    )
    return (
        union_all([stored_df, added_df, negated_df], fill_missing=True)
        .groupBy("measure_name")
        .agg(
            *named_columns(
                source_value=total("source_value"), mart_value=total("mart_value")
            )
        )
        .selectExpr("*", _IS_CONSERVED)
    )
