"""Reconciliation controls: nineteen rules that produce sixteen exception codes.

Rules are declarative: each defines a predicate on a matched row and the measures to report when it is true.
Any number of rules for the same entity are evaluated in a single pass, and no rule suppresses another.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.aggregates import value_if
from tieout.functions.money import MONEY_TYPE, convert_currency, max_abs_difference
from tieout.functions.sql import any_of, case_when, literal, named_columns, inline_rows
from tieout.operators.flags import event_flags, settlement_flags
from tieout.operators.matching.ledger import EVENT_DIFF_COLUMNS, SETTLEMENT_DIFF_COLUMNS
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.matching.payouts import HEADER_DIFF_COLUMNS
from tieout.policy import Policy


class Subject(NamedTuple):
    """An entity type and the names of its key, business date and currency columns."""

    entity_type: str
    key: str
    day: str
    currency: str


INVOICE = Subject("INVOICE", "invoice_id", "invoice_date", "invoice_currency")
EVENT = Subject("FINANCIAL_EVENT", "financial_event_id", "event_date", "currency")
SETTLEMENT = Subject(
    "SETTLEMENT", "settlement_id", "settlement_date", "settlement_currency"
)


@dataclass(frozen=True, kw_only=True)
class Rule:
    """An exception condition and the values to report for rows that meet it.

    ``code``, ``source`` and ``entity_type`` are plain strings. The other fields are SQL expressions evaluated
    against the matched row.

    Attributes:
        source: The model that holds the evidence for investigating the exception.
        entity_type: Overrides the control's entity type when the exception concerns a more specific one.
        exposure: The EUR amount at risk, reported as an absolute value.
    """

    code: str
    source: str
    when: str
    entity_type: str | None = None
    status: str = "'OPEN_BREAK'"
    severity: str = "'CRITICAL'"
    exposure: str | None = None
    age_days: str | None = None
    observed: str | None = None
    expected: str | None = None
    difference: str | None = None


# Optional rule measures, as (Rule field, exception queue column, SQL type).
_MEASURES = (
    ("age_days", "age_days", "INT"),
    ("observed", "observed_amount_eur", MONEY_TYPE),
    ("expected", "expected_amount_eur", MONEY_TYPE),
    ("difference", "difference_amount_eur", MONEY_TYPE),
)


class Control(NamedTuple):
    """A group of related rules for one entity type."""

    subject: Subject
    rules: Callable[[Policy], list[Rule]]


def _aging_fields(date_column: str, grace_days: int, policy: Policy) -> dict[str, str]:
    """Build the age, status and severity expressions. An exception is pending until its grace period expires."""
    age = f"datediff({literal(policy.as_of)}, {date_column})"
    return {
        "age_days": age,
        "status": f"IF({age} <= {grace_days}, 'PENDING', 'OPEN_BREAK')",
        "severity": f"IF({age} <= {grace_days}, 'INFO', 'CRITICAL')",
    }


# Maps each exception code subject to aging to the Policy field that holds its grace period.
_GRACE_PERIOD_FIELDS = {
    "MISSING_SETTLEMENT": "settlement_days",
    "MISSING_BANK_RECEIPT": "bank_days",
}


def _if_billed_in_eur(amount: str) -> str:
    """Return SQL for ``amount`` on EUR invoices and null otherwise, since invoices have no FX rate of their own."""
    return value_if(amount, "invoice_currency = 'EUR'")


def _invoice_capture_rules(_: Policy) -> list[Rule]:
    common_fields = {
        "source": "invoice_payment_summary",
        "observed": _if_billed_in_eur("capture_amount"),
        "expected": _if_billed_in_eur("total_amount"),
        "difference": _if_billed_in_eur("capture_amount - total_amount"),
    }
    return [
        Rule(
            code="MISSING_CAPTURE",
            when="capture_count = 0 AND (invoice_status = 'PAID' OR successful_attempt_count > 0)",
            exposure=common_fields["expected"],
            **common_fields,
        ),
        Rule(
            code="DUPLICATE_CAPTURE",
            when="capture_count > 1",
            exposure=f"coalesce(capture_amount_eur, {common_fields['observed']})",
            **common_fields,
        ),
    ]


def _product_mapping_rules(_: Policy) -> list[Rule]:
    return [
        Rule(
            code="UNMAPPED_PRODUCT",
            source="invoice_product_mapping",
            when="product_id IS NOT NULL AND NOT is_product_mapped",
            severity="'WARNING'",
            exposure=f"coalesce(capture_amount_eur, {_if_billed_in_eur('total_amount')})",
        )
    ]


def _capture_amount_rules(_: Policy) -> list[Rule]:
    difference_eur = convert_currency(
        "capture_minus_invoice_amount", "reference_fx_rate"
    )
    return [
        Rule(
            code="CAPTURE_AMOUNT_MISMATCH",
            source="payment_reconciliation_fact",
            entity_type="CAPTURE",
            when=f"{IS_CAPTURE} AND NOT capture_amount_matches_invoice",
            exposure=difference_eur,
            observed="event_amount_eur",
            expected=value_if(
                convert_currency("invoice_total_amount", "reference_fx_rate"),
                "capture_currency_matches_invoice",
            ),
            difference=difference_eur,
        )
    ]


def _refund_rules(_: Policy) -> list[Rule]:
    excess_refund_eur = "refund_amount_eur - event_amount_eur"
    return [
        Rule(
            code="INVALID_REFUND",
            source="financial_event_reference",
            when="is_orphan_refund",
            exposure="event_amount_eur",
            observed="event_amount_eur",
            expected="0",
            difference="event_amount_eur",
        ),
        Rule(
            code="OVER_REFUND",
            source="capture_lifecycle",
            entity_type="CAPTURE",
            when=f"{IS_CAPTURE} AND refund_amount > event_amount",
            exposure=excess_refund_eur,
            observed="refund_amount_eur",
            expected="event_amount_eur",
            difference=excess_refund_eur,
        ),
    ]


def _settlement_timing_rules(policy: Policy) -> list[Rule]:
    common_fields = {
        "source": "financial_event_settlement_mapping",
        "exposure": "event_amount_eur",
    }
    return [
        Rule(
            code="MISSING_SETTLEMENT",
            when="NOT has_settlement",
            **_aging_fields("event_date", policy.settlement_days, policy),
            **common_fields,
        ),
        Rule(
            code="LATE_SETTLEMENT",
            when=(
                f"settlement_delay_days > {policy.settlement_days} "
                f"AND settlement_date <= {literal(policy.as_of)}"
            ),
            status="'RESOLVED'",
            severity="'WARNING'",
            age_days="settlement_delay_days",
            **common_fields,
        ),
    ]


def _fx_rate_rules(policy: Policy) -> list[Rule]:
    return [
        Rule(
            code="MISSING_FX_RATE",
            source="reference_fx_enrichment",
            when="reference_fx_rate IS NULL",
        ),
        Rule(
            code="FX_RATE_OUTLIER",
            source="financial_event_settlement_mapping",
            when=event_flags(policy)["is_fx_rate_outlier"],
            severity="'WARNING'",
            exposure=convert_currency("event_amount_eur", "psp_fx_rate_variance_ratio"),
        ),
    ]


def _ledger_rules(
    source: str, amount_column: str, diff_columns: Sequence[str], flags: dict[str, str]
) -> list[Rule]:
    """Build the three ledger rules shared by events and payouts. Rows with multiple posted entries trigger none."""
    imbalance_column = "posted_journal_balance_difference_eur"
    return [
        Rule(
            code="MISSING_LEDGER_POSTING",
            source=source,
            when="posted_journal_entry_count = 0",
            exposure=amount_column,
            expected=amount_column,
        ),
        Rule(
            code="LEDGER_AMOUNT_MISMATCH",
            source=source,
            when=f"NOT {flags['is_ledger_amount_within_tolerance']}",
            exposure=max_abs_difference(diff_columns),
            # The three legs of a payout have no single expected amount.
            expected=amount_column if diff_columns == EVENT_DIFF_COLUMNS else None,
        ),
        Rule(
            code="UNBALANCED_JOURNAL",
            source=source,
            when=f"NOT {flags['is_journal_balanced_within_tolerance']}",
            exposure=imbalance_column,
            difference=imbalance_column,
        ),
    ]


def _event_ledger_rules(policy: Policy) -> list[Rule]:
    return _ledger_rules(
        "financial_event_accounting_context",
        "event_amount_eur",
        EVENT_DIFF_COLUMNS,
        event_flags(policy),
    )


def _settlement_ledger_rules(policy: Policy) -> list[Rule]:
    return _ledger_rules(
        "settlement_reconciliation_fact",
        "gross_amount",
        SETTLEMENT_DIFF_COLUMNS,
        settlement_flags(policy),
    )


def _settlement_total_rules(policy: Policy) -> list[Rule]:
    return [
        Rule(
            code="SETTLEMENT_TOTAL_MISMATCH",
            source="settlement_reconciliation_fact",
            when=f"NOT {settlement_flags(policy)['is_settlement_total_within_tolerance']}",
            exposure=max_abs_difference(HEADER_DIFF_COLUMNS),
        )
    ]


def _bank_receipt_rules(policy: Policy) -> list[Rule]:
    common_fields = {
        "source": "settlement_reconciliation_fact",
        "expected": "net_payout_amount",
    }
    return [
        Rule(
            code="MISSING_BANK_RECEIPT",
            when="settlement_status = 'PAID' AND eligible_bank_receipt_count = 0",
            exposure="net_payout_amount",
            **_aging_fields("settlement_date", policy.bank_days, policy),
            **common_fields,
        ),
        Rule(
            code="BANK_AMOUNT_MISMATCH",
            when=f"NOT {settlement_flags(policy)['is_bank_amount_within_tolerance']}",
            exposure="bank_minus_settlement_amount",
            age_days="bank_delay_days",
            observed="bank_amount",
            difference="bank_minus_settlement_amount",
            **common_fields,
        ),
    ]


INVOICE_CAPTURES = Control(INVOICE, _invoice_capture_rules)
PRODUCT_MAPPING = Control(INVOICE, _product_mapping_rules)
CAPTURE_AMOUNTS = Control(EVENT, _capture_amount_rules)
REFUNDS = Control(EVENT, _refund_rules)
SETTLEMENT_TIMING = Control(EVENT, _settlement_timing_rules)
FX_RATES = Control(EVENT, _fx_rate_rules)
EVENT_LEDGER = Control(EVENT, _event_ledger_rules)
SETTLEMENT_TOTALS = Control(SETTLEMENT, _settlement_total_rules)
BANK_RECEIPTS = Control(SETTLEMENT, _bank_receipt_rules)
SETTLEMENT_LEDGER = Control(SETTLEMENT, _settlement_ledger_rules)

CONTROLS = (
    INVOICE_CAPTURES,
    PRODUCT_MAPPING,
    CAPTURE_AMOUNTS,
    REFUNDS,
    SETTLEMENT_TIMING,
    FX_RATES,
    EVENT_LEDGER,
    SETTLEMENT_TOTALS,
    BANK_RECEIPTS,
    SETTLEMENT_LEDGER,
)
EXCEPTION_CODES = tuple(
    sorted({rule.code for control in CONTROLS for rule in control.rules(Policy())})
)


def get_rules_for(entity: Subject, policy: Policy) -> list[Rule]:
    """Return the rules of all controls that apply to ``entity``."""
    return [
        rule
        for control in CONTROLS
        if control.subject == entity
        for rule in control.rules(policy)
    ]


def referenced_identifiers(entity: Subject, rules: Sequence[Rule]) -> set[str]:
    """Return all word tokens in an entity spec and its rules, a superset of the columns :func:`evaluate_rules` reads."""
    expressions = [
        *entity,
        *(expr for rule in rules for expr in asdict(rule).values() if expr),
    ]
    return {name for expr in expressions for name in re.findall(r"\w+", expr)}


def evaluate_rules(
    matched_df: DataFrame,
    entity: Subject,
    rules: Sequence[Rule],
    policy: Policy,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one exception per triggered rule for each row dated on or before the policy's as-of date.

    The result includes the measures reported by at least one rule, followed by ``passthrough_columns``.
    """

    def build_rule_case(get_expr: Callable[[Rule], str | None]) -> str:
        return case_when(
            "_rule",
            {index: get_expr(rule) or "NULL" for index, rule in enumerate(rules)},
        )

    def build_measure(field: str, data_type: str) -> str:
        return (
            f"CAST({build_rule_case(lambda rule: getattr(rule, field))} AS {data_type})"
        )

    triggered_rules_sql = ", ".join(
        value_if(str(index), rule.when) for index, rule in enumerate(rules)
    )
    return (
        matched_df.filter(
            f"{entity.day} <= {literal(policy.as_of)} AND {any_of(rule.when for rule in rules)}"
        )
        .selectExpr("*", f"explode(array({triggered_rules_sql})) AS _rule")
        .filter("_rule IS NOT NULL")
        .select(
            *named_columns(
                exception_code=build_rule_case(lambda rule: literal(rule.code)),
                entity_type=build_rule_case(
                    lambda rule: literal(rule.entity_type or entity.entity_type)
                ),
                entity_id=entity.key,
                exception_status=build_rule_case(lambda rule: rule.status),
                severity=build_rule_case(lambda rule: rule.severity),
                business_date=entity.day,
                currency=entity.currency,
                control_source=build_rule_case(lambda rule: literal(rule.source)),
                exception_amount_eur=f"abs({build_measure('exposure', MONEY_TYPE)})",
                **{
                    column: build_measure(field, data_type)
                    for field, column, data_type in _MEASURES
                    if any(getattr(rule, field) for rule in rules)
                },
            ),
            *passthrough_columns,
        )
    )


def carry_forward_exceptions(exceptions: DataFrame, policy: Policy) -> DataFrame:
    """Roll outstanding exceptions forward to the policy's as-of date, recomputing age, status and severity."""
    aging_by_code = {
        code: _aging_fields("business_date", getattr(policy, grace_field), policy)
        for code, grace_field in _GRACE_PERIOD_FIELDS.items()
    }
    updates = {"as_of_date": literal(policy.as_of)}
    for column, field in {
        "age_days": "age_days",
        "exception_status": "status",
        "severity": "severity",
    }.items():
        case_expr = case_when(
            "exception_code",
            {code: fields[field] for code, fields in aging_by_code.items()},
        )
        updates[column] = f"coalesce({case_expr}, {column})"
    return exceptions.withColumns(
        {column: F.expr(sql) for column, sql in updates.items()}
    )


def restate_exceptions(
    exceptions: DataFrame, scenarios: Iterable[tuple[Policy, Mapping[str, str]]]
) -> DataFrame:
    """Return one row per exception and policy, with its ``status`` under that policy (null if not raised).

    This lets a single rule evaluation serve many policies. The exceptions must come from a policy with thresholds
    at least as strict and an as-of date at least as late, and must include ``psp_fx_rate_variance_ratio``.
    Each scenario pairs a policy with label columns for its rows, given as a mapping of name to SQL expression.
    """
    scenario_rows = [
        {**labels, **{name: literal(value) for name, value in asdict(policy).items()}}
        for policy, labels in scenarios
    ]
    exceeds_tolerance = "exception_amount_eur > amount_tolerance"
    condition_by_code = {
        "SETTLEMENT_TOTAL_MISMATCH": exceeds_tolerance,
        "BANK_AMOUNT_MISMATCH": exceeds_tolerance,
        "LEDGER_AMOUNT_MISMATCH": exceeds_tolerance,
        "UNBALANCED_JOURNAL": exceeds_tolerance,
        "FX_RATE_OUTLIER": "abs(psp_fx_rate_variance_ratio) > fx_ratio",
        "LATE_SETTLEMENT": "age_days > settlement_days AND business_date + age_days <= as_of",
    }
    aging_status_by_code = {
        code: f"IF(business_date + {grace_field} >= as_of, 'PENDING', 'OPEN_BREAK')"
        for code, grace_field in _GRACE_PERIOD_FIELDS.items()
    }
    status = value_if(
        f"coalesce({case_when('exception_code', aging_status_by_code)}, exception_status)",
        f"business_date <= as_of AND coalesce({case_when('exception_code', condition_by_code)}, true)",
    )
    return exceptions.selectExpr("*", inline_rows(*scenario_rows)).selectExpr(
        "*", f"{status} AS status"
    )
