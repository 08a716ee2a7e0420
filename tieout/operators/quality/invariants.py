"""Row-level invariants for staged tables, matching models and marts, as failure conditions keyed by model and check.

The checks deliberately reimplement the models' arithmetic. A check that reused a model's expressions would
pass even if the model were wrong.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import any_of, case_when, literal, is_in
from tieout.operators.controls import EXCEPTION_CODES
from tieout.operators.joins import broadcast_if_small, union_all
from tieout.operators.kpis import CAPTURE_STATUSES
from tieout.operators.matching.ledger import EVENT_DIFF_COLUMNS, SETTLEMENT_DIFF_COLUMNS
from tieout.operators.matching.payments import IS_CAPTURE, IS_REVERSAL
from tieout.operators.matching.payouts import HEADER_DIFF_COLUMNS
from tieout.operators.quality.findings import violations
from tieout.policy import Policy
from tieout.shapes import MODEL_SCHEMAS

Invariants = dict[str, dict[str, str]]

STAGING_INVARIANTS: Invariants = {
    "financial_events": {
        "amount_negative": "event_amount < 0",
        "sign_wrong": (
            f"({IS_CAPTURE} AND signed_event_amount != event_amount) "
            f"OR ({IS_REVERSAL} AND signed_event_amount + event_amount != 0)"
        ),
    },
    "statement_transactions": {"account_not_in_eur": "currency != 'EUR'"},
    "fx_rates": {
        "rate_not_positive": "least(units_per_eur, eur_per_unit) <= 0",
        "eur_not_one": "currency = 'EUR' AND (units_per_eur != 1 OR eur_per_unit != 1)",
        "derived_flag_wrong": "NOT is_derived_rate <=> (currency = 'EUR')",
        "orientations_disagree": "units_per_eur * eur_per_unit NOT BETWEEN 0.999999 AND 1.000001",
    },
}

MATCHING_INVARIANTS: Invariants = {
    "events_with_fx": {"future_rate_used": "reference_fx_rate_date > event_date"},
    "capture_lifecycle": {
        f"net{suffix}_wrong": (
            f"net_capture_amount{suffix} + refund_amount{suffix} + chargeback_amount{suffix} != capture_amount{suffix}"
        )
        for suffix in ("", "_eur")
    },
    "journal_entries": {
        "balance_wrong": "journal_balance_difference_eur + total_credit_eur_amount != total_debit_eur_amount"
    },
}

# Non-nullable columns of each model, in addition to its key columns.
_EXTRA_REQUIRED_COLUMNS = {
    "events_with_fx": ("event_date", "currency"),
    "event_settlement_mapping": ("settlement_item_count", "settlement_count"),
    "payment_reconciliation": ("invoice_id",),
    "settlement_reconciliation": ("settlement_date",),
    "reconciliation_exceptions": ("entity_id", "business_date", "as_of_date"),
}


def not_null_checks(model_name: str) -> dict[str, str]:
    """Build a not-null check for each required column of a matching model or mart."""
    required_columns = (
        *MODEL_SCHEMAS[model_name].key,
        *_EXTRA_REQUIRED_COLUMNS.get(model_name, ()),
    )
    # product_id is null for payout exceptions and for the daily rows that count them.
    return {
        f"null_in:{column}": f"{column} IS NULL"
        for column in required_columns
        if column != "product_id"
    }


def find_row_violations(
    models: Mapping[str, DataFrame], checks: Invariants
) -> DataFrame:
    """Return findings for rows that have a null in a required column or fail one of their model's ``checks``."""
    return union_all(
        violations(
            df,
            name,
            MODEL_SCHEMAS[name].key,
            **not_null_checks(name),
            **checks.get(name, {}),
        )
        for name, df in models.items()
    )


def find_stale_rates(events_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return a finding for each event that used an outdated FX rate, or no rate although one was available."""
    next_rates_df = rates_df.selectExpr(
        "currency AS _currency",
        "lag(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS _follows",
        "rate_date AS next_rate_date",
    )
    join_condition = F.expr(
        "currency = _currency AND reference_fx_rate_date <=> _follows"
    )
    return violations(
        events_df.join(broadcast_if_small(next_rates_df), join_condition, "left"),
        "events_with_fx",
        ["financial_event_id"],
        newer_rate_skipped="next_rate_date <= event_date",
    )


def exception_policy_checks(policy: Policy) -> dict[str, str]:
    """Build checks that flag reconciliation exceptions inconsistent with the policy that produced them."""

    def status_by_age(grace_days: int) -> str:
        return f"IF(age_days > {grace_days}, 'OPEN_BREAK/CRITICAL', 'PENDING/INFO')"

    expected_statuses = {
        "MISSING_SETTLEMENT": status_by_age(policy.settlement_days),
        "MISSING_BANK_RECEIPT": status_by_age(policy.bank_days),
        "LATE_SETTLEMENT": "'RESOLVED/WARNING'",
        "FX_RATE_OUTLIER": "'OPEN_BREAK/WARNING'",
        "UNMAPPED_PRODUCT": "'OPEN_BREAK/WARNING'",
    }
    age_matches_as_of = (
        f"age_days >= 0 AND business_date + age_days = {literal(policy.as_of)}"
    )
    age_rules = {
        "MISSING_SETTLEMENT": age_matches_as_of,
        "MISSING_BANK_RECEIPT": age_matches_as_of,
        "LATE_SETTLEMENT": f"age_days > {policy.settlement_days}",
    }
    return {
        "status_or_severity_wrong": (
            "NOT concat(exception_status, '/', severity) "
            f"<=> coalesce({case_when('exception_code', expected_statuses)}, 'OPEN_BREAK/CRITICAL')"
        ),
        "age_wrong": case_when(
            "exception_code",
            {code: f"({rule}) IS NOT TRUE" for code, rule in age_rules.items()},
        ),
        "not_dated_by_as_of": f"(business_date <= {literal(policy.as_of)}) IS NOT TRUE",
        "code_unknown": f"({is_in('exception_code', EXCEPTION_CODES)}) IS NOT TRUE",
        "entity_type_unknown": "(entity_type IN ('INVOICE', 'CAPTURE', 'FINANCIAL_EVENT', 'SETTLEMENT')) IS NOT TRUE",
        "exposure_negative": "exception_amount_eur < 0",
    }


def marts(policy: Policy) -> Invariants:
    """Return the invariants for the four marts, given the policy they were built with."""

    def tolerance_flag_check(
        flag: str, diff_exprs: Sequence[str], precondition: str = "true"
    ) -> str:
        exceeded = any_of(
            f"abs({diff}) > {literal(policy.amount_tolerance)}" for diff in diff_exprs
        )
        has_null = any_of(f"{diff} IS NULL" for diff in diff_exprs)
        expected = f"CASE WHEN NOT ({precondition}) THEN NULL WHEN {exceeded} THEN false WHEN NOT {has_null} THEN true END"
        return f"NOT {flag} <=> {expected}"

    def ledger_flag_checks(diff_columns: Sequence[str]) -> dict[str, str]:
        posted_once = "posted_journal_entry_count = 1"
        return {
            "ledger_flag_wrong": tolerance_flag_check(
                "is_ledger_amount_within_tolerance", diff_columns, posted_once
            ),
            "balance_flag_wrong": tolerance_flag_check(
                "is_journal_balanced_within_tolerance",
                ["posted_journal_balance_difference_eur"],
                posted_once,
            ),
        }

    def sum_over_statuses(suffix: str) -> str:
        return " + ".join(f"{status.lower()}_{suffix}" for status in CAPTURE_STATUSES)

    threshold = literal(policy.fx_ratio)
    return {
        "payment_reconciliation": {
            "invoice_difference_wrong": (
                "capture_currency_matches_invoice "
                "AND capture_minus_invoice_amount + invoice_total_amount != capture_amount"
            ),
            "outlier_flag_wrong": (
                f"NOT is_fx_rate_outlier <=> (psp_fx_rate_variance_ratio NOT BETWEEN -{threshold} AND {threshold})"
            ),
            **ledger_flag_checks(EVENT_DIFF_COLUMNS),
        },
        "settlement_reconciliation": {
            "total_flag_wrong": tolerance_flag_check(
                "is_settlement_total_within_tolerance", HEADER_DIFF_COLUMNS
            ),
            "bank_flag_wrong": tolerance_flag_check(
                "is_bank_amount_within_tolerance",
                ["bank_amount - net_payout_amount"],
                "eligible_bank_receipt_count = 1",
            ),
            **ledger_flag_checks(SETTLEMENT_DIFF_COLUMNS),
        },
        "reconciliation_exceptions": exception_policy_checks(policy),
        "finance_daily": {
            "status_counts_wrong": f"{sum_over_statuses('capture_count')} != capture_count",
            "status_amounts_wrong": f"{sum_over_statuses('capture_amount_eur')} != valued_capture_amount_eur",
            "rate_out_of_bounds": "amount_reconciliation_rate NOT BETWEEN 0 AND 1",
            "rate_wrong": (
                "abs(amount_reconciliation_rate * valued_capture_amount_eur - reconciled_capture_amount_eur) "
                "> abs(valued_capture_amount_eur) * 0.000001"
            ),
        },
    }
