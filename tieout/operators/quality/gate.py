"""Quality gate for the financial close. Stricter than the controls: requires exactly one match and zero differences."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if, whole_total
from tieout.functions.sql import any_of, case_when, literal, named_columns, inline_rows
from tieout.operators.joins import union_all
from tieout.operators.matching.ledger import EVENT_DIFF_COLUMNS, SETTLEMENT_DIFF_COLUMNS
from tieout.operators.matching.payouts import HEADER_DIFF_COLUMNS
from tieout.operators.quality.findings import key_text
from tieout.shapes import MODEL_SCHEMAS


class Check(NamedTuple):
    """A row-level check on a model. A row fails if any condition in ``fails_if`` is true."""

    model: str
    fails_if: list[str]


def _not_zero(diff_columns: Iterable[str]) -> list[str]:
    return [f"{column} != 0" for column in diff_columns]


def _not_true(*flags: str) -> list[str]:
    return [f"{flag} IS NOT TRUE" for flag in flags]


_LEDGER_FLAGS = (
    "is_ledger_amount_within_tolerance",
    "is_journal_balanced_within_tolerance",
)

CHECKS = {
    "event_settlement": Check(
        "event_settlement_mapping",
        [
            "reference_fx_rate IS NULL",
            "settlement_item_count != 1",
            "settlement_count != 1",
        ],
    ),
    "event_ledger": Check(
        "event_accounting_context",
        ["posted_journal_entry_count != 1", *_not_zero(EVENT_DIFF_COLUMNS)],
    ),
    "settlement_ledger": Check(
        "settlement_accounting_context",
        ["posted_journal_entry_count != 1", *_not_zero(SETTLEMENT_DIFF_COLUMNS)],
    ),
    "journal_balance": Check(
        "journal_entries", ["journal_balance_difference_eur != 0"]
    ),
    "settlement_cash": Check(
        "settlement_bank_context",
        [
            *_not_zero([*HEADER_DIFF_COLUMNS, "bank_minus_settlement_amount"]),
            "settlement_status = 'PAID' AND eligible_bank_receipt_count != 1",
        ],
    ),
    "payment_flags": Check(
        "payment_reconciliation",
        [
            "invoice_capture_count != 1",
            "settlement_count != 1",
            "is_fx_rate_outlier IS NOT FALSE",
            *_not_true(
                "capture_amount_matches_invoice", "is_product_mapped", *_LEDGER_FLAGS
            ),
        ],
    ),
    "settlement_flags": Check(
        "settlement_reconciliation",
        [
            *_not_true("is_settlement_total_within_tolerance", *_LEDGER_FLAGS),
            "settlement_status = 'PAID' AND is_bank_amount_within_tolerance IS NOT TRUE",
        ],
    ),
    "no_exceptions": Check("reconciliation_exceptions", ["true"]),
    "daily_status": Check(
        "finance_daily",
        [
            "unvalued_capture_count + pending_capture_count + open_break_capture_count + exception_count > 0"
        ],
    ),
}


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks with one scan per model. Failing rows keep their ``record_key``; passing rows are only counted."""
    result_dfs = (
        models[check.model].select(
            *named_columns(
                check_name=literal(name),
                is_failed=f"{any_of(check.fails_if)} IS TRUE",
                record_key=value_if(
                    key_text(MODEL_SCHEMAS[check.model].key), "is_failed"
                ),
            )
        )
        for name, check in CHECKS.items()
    )
    return (
        union_all(result_dfs)
        .groupBy("check_name", "is_failed", "record_key")
        .agg(*named_columns(row_count="count(*)"))
    )


def get_failing_keys(results_df: DataFrame) -> DataFrame:
    """Return the failures from :func:`run_checks` as findings."""
    model_expr = case_when(
        "check_name", {name: literal(check.model) for name, check in CHECKS.items()}
    )
    return results_df.filter("is_failed").selectExpr(
        f"{model_expr} AS model_name", "check_name", "record_key", "row_count"
    )


def build_scorecard(results_df: DataFrame) -> DataFrame:
    """Summarize :func:`run_checks` results as one row per check, including checks on empty models."""
    count_exprs = {}
    for name in CHECKS:
        count_exprs[f"{name}_checked"] = whole_total(
            "row_count", f"check_name = {literal(name)}"
        )
        count_exprs[f"{name}_failed"] = whole_total(
            "row_count", f"check_name = {literal(name)} AND is_failed"
        )
    check_rows = (
        {
            "check_name": literal(name),
            "checked_count": f"{name}_checked",
            "failed_count": f"{name}_failed",
        }
        for name in CHECKS
    )
    scorecard_df = results_df.agg(*named_columns(**count_exprs)).selectExpr(
        inline_rows(*check_rows)
    )
    return scorecard_df.selectExpr("*", "failed_count = 0 AS is_passed")
