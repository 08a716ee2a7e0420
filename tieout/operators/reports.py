"""Column selection and sort order for the two Finance report datasets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import all_of, named_columns
from tieout.operators.kpis import kpi_totals
from tieout.operators.ordering import with_row_number


class Report(NamedTuple):
    """A projection of a mart with a deterministic sort order (no ties)."""

    columns: tuple[str, ...]
    order: Callable[[], list[str | Column]]

    def sorted(self, mart_df: DataFrame) -> DataFrame:
        """Return the report rows, globally sorted for writing."""
        return mart_df.selectExpr(*self.columns).orderBy(*self.order())

    def numbered(self, mart_df: DataFrame) -> DataFrame:
        """Return the report rows with their sort position as ``row_no``."""
        return with_row_number(mart_df.selectExpr(*self.columns), self.order())


DAILY_SUMMARY = Report(
    columns=tuple("""
        business_date product_id product_name product_family currency invoice_count capture_count
        capture_amount valued_capture_amount_eur unvalued_capture_count reconciled_capture_amount_eur
        open_break_capture_amount_eur amount_reconciliation_rate refund_amount chargeback_amount
        exception_count open_break_exception_count critical_exception_count gross_exception_amount_eur
        """.split()),
    order=lambda: [
        "business_date",
        F.asc_nulls_first("product_id"),
        F.asc_nulls_last("currency"),
    ],
)

EXCEPTION_QUEUE = Report(
    columns=tuple("""
        exception_id exception_code exception_status severity entity_type entity_id business_date product_id
        product_name currency exception_amount_eur age_days observed_amount_eur expected_amount_eur
        difference_amount_eur control_source
        """.split()),
    order=lambda: [
        F.expr(
            "CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'INFO' THEN 3 ELSE 4 END"
        ),
        "exception_code",
        "business_date",
        "entity_type",
        "entity_id",
    ],
)

# Metrics that must match between a report and its marts: exactly, or within one cent for EUR amounts.
_EXACT_METRICS = (
    "daily_row_count",
    "exception_row_count",
    "codes",
    "exception_count",
    "unvalued_capture_count",
)
_EUR_METRICS = ("valued_capture_amount_eur", "reconciled_capture_amount_eur")


def compare_report(
    summary_df: DataFrame,
    queue_df: DataFrame,
    daily_df: DataFrame,
    exceptions_df: DataFrame,
) -> DataFrame:
    """Return one row of report totals, with ``is_faithful`` indicating whether they match the marts."""

    def compute_metrics(
        kpi_df: DataFrame, exception_rows_df: DataFrame, alias: str
    ) -> DataFrame:
        stats_df = exception_rows_df.agg(
            *named_columns(
                exception_row_count="count(*)",
                codes="sort_array(collect_set(exception_code))",
            )
        )
        metrics_df = kpi_totals(kpi_df).unionByName(stats_df, allowMissingColumns=True)
        return metrics_df.selectExpr(
            f"struct({', '.join(f'max({name}) AS {name}' for name in metrics_df.columns)}) AS {alias}"
        )

    metrics_match = all_of(
        [
            *(f"report.{name} = marts.{name}" for name in _EXACT_METRICS),
            *(f"abs(report.{name} - marts.{name}) <= 0.01" for name in _EUR_METRICS),
        ]
    )
    return (
        compute_metrics(summary_df, queue_df, "report")
        .unionByName(
            compute_metrics(daily_df, exceptions_df, "marts"), allowMissingColumns=True
        )
        .selectExpr("max(report) AS report", "max(marts) AS marts")
        .selectExpr(
            "report.daily_row_count",
            "report.exception_row_count",
            "CAST(size(report.codes) AS BIGINT) AS exception_code_count",
            "report.exception_count",
            "report.unvalued_capture_count",
            *(f"report.{name}" for name in _EUR_METRICS),
            "report.below_full_rate_count",
            f"{metrics_match} AS is_faithful",
        )
    )
