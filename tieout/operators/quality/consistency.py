"""Consistency checks across invoices, payment attempts and provider events."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.functions.sql import any_of, case_when, literal, named_columns, inline_rows
from tieout.operators.joins import lookup_join, join_summary, union_all
from tieout.operators.matching.payments import IS_CAPTURE, IS_REVERSAL, with_attempts
from tieout.sources.catalog import TABLES
from tieout.sources.tables import Sources


class _ConsistencyRule(NamedTuple):
    """An equality check on rows matching ``applies``. If set, ``holds_if`` replaces the equality condition."""

    observed: str
    expected: str
    applies: str = "true"
    holds_if: str | None = None

    @property
    def is_broken(self) -> str:
        return f"({self.applies}) AND ({self.holds_if or f'{self.observed} <=> ({self.expected})'}) IS NOT TRUE"


def _find_violations(df: DataFrame, table: str, **rules: _ConsistencyRule) -> DataFrame:
    rule_results = (
        {
            "rule_name": literal(name),
            "observed_value": f"CAST({rule.observed} AS STRING)",
            "expected_value": f"CAST({rule.expected} AS STRING)",
            "is_broken": rule.is_broken,
        }
        for name, rule in rules.items()
    )
    return (
        df.filter(any_of(rule.is_broken for rule in rules.values()))
        .selectExpr(
            f"{literal(table)} AS table_name",
            f"{TABLES[table].key} AS record_key",
            inline_rows(*rule_results),
        )
        .filter("is_broken")
        .drop("is_broken")
    )


def find_billing_inconsistencies(sources: Sources) -> DataFrame:
    """Return one row per record and violated rule, with the observed and expected values as strings.

    Comparisons are exact and null-safe. A capture with no attempt, or a reversal with no capture, violates only
    the rule that checks for that parent record.
    """
    events = sources["financial_events"]
    attempts = sources["payment_attempts"]
    captures = events.filter(IS_CAPTURE)
    capture_counts = captures.groupBy("payment_attempt_id").agg(
        *named_columns(capture_count="count(*)")
    )
    attempt_lookup = attempts.selectExpr(
        "payment_attempt_id", "struct(status, currency, amount_minor) AS attempt"
    )
    parent_lookup = events.selectExpr(
        "financial_event_id", "struct(event_type, invoice_id, currency) AS parent"
    )
    expected_count = case_when("invoice_status", {"PAID": "1", "UNCOLLECTIBLE": "0"})
    has_attempt = "attempt IS NOT NULL"
    has_capture = f"parent.{IS_CAPTURE}"
    return union_all(
        [
            _find_violations(
                with_attempts(sources["invoices"], attempts),
                "invoices",
                INVOICE_TOTAL=_ConsistencyRule(
                    "total_minor", "CAST(subtotal_minor AS DECIMAL(20,0)) + tax_minor"
                ),
                SUCCESS_COUNT=_ConsistencyRule(
                    "successful_attempt_count",
                    expected_count,
                    f"{expected_count} IS NOT NULL",
                ),
            ),
            _find_violations(
                join_summary(
                    attempts.filter("status = 'SUCCEEDED'"),
                    capture_counts,
                    "payment_attempt_id",
                ),
                "payment_attempts",
                CAPTURE_COUNT=_ConsistencyRule("coalesce(capture_count, 0)", "1"),
            ),
            _find_violations(
                lookup_join(captures, attempt_lookup, "payment_attempt_id"),
                "financial_events",
                ATTEMPT_STATUS=_ConsistencyRule("attempt.status", "'SUCCEEDED'"),
                CAPTURE_AMOUNT=_ConsistencyRule(
                    "amount_minor", "attempt.amount_minor", has_attempt
                ),
                CAPTURE_CURRENCY=_ConsistencyRule(
                    "currency", "attempt.currency", has_attempt
                ),
            ),
            _find_violations(
                lookup_join(
                    events.filter(IS_REVERSAL),
                    parent_lookup,
                    "original_capture_id",
                    "financial_event_id",
                ),
                "financial_events",
                PARENT_TYPE=_ConsistencyRule("parent.event_type", "'CAPTURE'"),
                REVERSAL_INVOICE=_ConsistencyRule(
                    "invoice_id", "parent.invoice_id", has_capture
                ),
                REVERSAL_CURRENCY=_ConsistencyRule(
                    "currency", "parent.currency", has_capture
                ),
                REVERSAL_AMOUNT=_ConsistencyRule(
                    "amount_minor", "NULL", holds_if="amount_minor > 0"
                ),
            ),
        ]
    )
