"""Build the expected journal lines for events and payouts, and compute ledger corrections."""

from pyspark.sql import DataFrame

from tieout import accounts
from tieout.functions.aggregates import whole_total
from tieout.functions.money import scale_minor_units
from tieout.functions.sql import (
    case_when,
    first_matching_label,
    literal,
    named_columns,
    inline_rows,
)
from tieout.operators.joins import lookup_join
from tieout.policy import Terms

_PAYOUT_SKIP_REASON = first_matching_label(
    NO_DATE="settlement_date IS NULL",
    NO_AMOUNT="gross_amount_minor IS NULL OR fee_amount_minor IS NULL OR net_payout_minor IS NULL",
)


def _journal_line(
    account_expr: str, debit: str = "0L", credit: str = "0L"
) -> dict[str, str]:
    return {
        "account_code": account_expr,
        "debit_eur_minor": debit,
        "credit_eur_minor": credit,
    }


def _as_journal_lines(
    lines: DataFrame, reference_type: str, key_col: str, date_col: str, terms: Terms
) -> DataFrame:
    # Prefix with the reference type's initial so that an event and a payout with the same ID do not collide.
    entry_id_parts = f"'{reference_type[0]}-', {key_col}"
    account_names = {
        code: literal(name) for code, name in accounts.ACCOUNT_NAMES.items()
    }
    return lines.selectExpr(
        f"concat('JL-', {entry_id_parts}, '-', account_code) AS journal_line_id",
        f"concat('JE-', {entry_id_parts}) AS journal_entry_id",
        f"date_add({date_col}, {terms.posting_delay_days}) AS posting_date",
        "account_code",
        f"{case_when('account_code', account_names)} AS account_name",
        "debit_eur_minor",
        "credit_eur_minor",
        "'PSP' AS source_system",
        f"'{reference_type}' AS source_reference_type",
        f"{key_col} AS source_reference",
        "'POSTED' AS journal_status",
    )


def build_event_journals(events_with_rates: DataFrame, terms: Terms) -> DataFrame:
    """Build a balanced debit and credit line for each bookable event, at the published FX rate."""

    def account_expr(side: str) -> str:
        codes_by_type = accounts.accounts_by_event_type(side)
        return case_when(
            "event_type",
            {event_type: literal(code) for event_type, code in codes_by_type.items()},
        )

    lines = (
        events_with_rates.filter("obstacle IS NULL")
        .selectExpr("*", f"{scale_minor_units('amount_minor', 'rate')} AS value")
        .selectExpr(
            "*",
            inline_rows(
                _journal_line(account_expr("debit"), debit="value"),
                _journal_line(account_expr("credit"), credit="value"),
            ),
        )
    )
    return _as_journal_lines(
        lines, "FINANCIAL_EVENT", "financial_event_id", "event_date", terms
    )


def build_settlement_journals(settlements: DataFrame, terms: Terms) -> DataFrame:
    """Build the journal lines for each payout: debit bank and any fee, credit clearing.

    If the header's net plus fee differs from its gross, the entry is left unbalanced.
    """
    lines_expr = inline_rows(
        _journal_line(literal(accounts.BANK), debit="net_payout_minor"),
        _journal_line(
            f"IF(fee_amount_minor > 0, {literal(accounts.PROCESSING_FEES)}, NULL)",
            debit="fee_amount_minor",
        ),
        _journal_line(literal(accounts.PSP_CLEARING), credit="gross_amount_minor"),
    )
    lines = (
        settlements.filter(f"{_PAYOUT_SKIP_REASON} IS NULL")
        .selectExpr("*", lines_expr)
        .filter("account_code IS NOT NULL")
    )
    return _as_journal_lines(
        lines, "SETTLEMENT", "settlement_id", "settlement_date", terms
    )


def find_unpostable_settlements(settlements: DataFrame) -> DataFrame:
    """Return payouts that cannot be posted, with the reason."""
    return settlements.selectExpr(
        "settlement_id", f"{_PAYOUT_SKIP_REASON} AS reason"
    ).filter("reason IS NOT NULL")


def compute_corrections(
    expected_lines: DataFrame, lines: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return a correcting line for each reference and account whose posted net differs from ``expected_lines``.

    ``entries`` holds the per-entry totals of ``lines`` and determines each line's posted status and source reference.
    """
    net_expr = "coalesce(debit_eur_minor, 0) - coalesce(credit_eur_minor, 0)"
    reference_key = "struct(source_reference_type, source_reference) AS reference"
    # Lines with a null entry ID form one entry. Wrapping the join key in a struct makes the join null-safe.
    entry_key = "struct(journal_entry_id) AS entry"
    posted_lines = lookup_join(
        lines.selectExpr(entry_key, "account_code", f"{net_expr} AS posted"),
        entries.filter("is_posted").selectExpr(entry_key, reference_key),
        "entry",
        how="inner",
    )
    # Each expected entry has exactly one clearing line, so these references need no deduplication.
    expected_references = expected_lines.filter(
        f"account_code = {literal(accounts.PSP_CLEARING)}"
    ).selectExpr(reference_key)
    return (
        lookup_join(posted_lines, expected_references, "reference", how="left_semi")
        .unionByName(
            expected_lines.selectExpr(
                reference_key, "account_code", f"{net_expr} AS expected"
            ),
            allowMissingColumns=True,
        )
        .groupBy(
            "reference.source_reference_type",
            "reference.source_reference",
            "account_code",
        )
        .agg(
            *named_columns(
                expected_minor=whole_total("expected"),
                posted_minor=whole_total("posted"),
            )
        )
        .filter("expected_minor != posted_minor")
        .selectExpr(
            "*",
            "greatest(expected_minor - posted_minor, 0) AS debit_eur_minor",
            "greatest(posted_minor - expected_minor, 0) AS credit_eur_minor",
        )
    )
