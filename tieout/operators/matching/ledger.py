"""Aggregate journal lines into entries and compare postings with their source events and payouts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import accounts
from tieout.functions.aggregates import (
    unique_value_or_null,
    value_if,
    single_match_or_null,
    whole_total,
)
from tieout.functions.money import from_minor_units, to_money, zero_if_null
from tieout.functions.sql import any_of, case_when, literal, named_columns
from tieout.operators.joins import broadcast_if_small, join_summary
from tieout.sources.scratch import materialize

IS_POSTED = "journal_status = 'POSTED'"
EVENT_DIFF_COLUMNS = (
    "ledger_debit_minus_expected_amount_eur",
    "ledger_credit_minus_expected_amount_eur",
)
SETTLEMENT_DIFF_COLUMNS = (
    "ledger_bank_minus_expected_amount_eur",
    "ledger_fee_minus_expected_amount_eur",
    "ledger_clearing_minus_expected_amount_eur",
)


class _Leg(NamedTuple):
    """The debit or credit side of one account (or all), with its names in entry and posting summary columns."""

    side: str
    account: str | None
    entry_name: str
    posted_name: str

    @property
    def posted_column(self) -> str:
        return f"posted_{self.posted_name}_{self.side}_eur_amount"


_LEGS = (
    _Leg("debit", None, "total", "total"),
    _Leg("credit", None, "total", "total"),
    _Leg("debit", accounts.BANK, "bank", "bank"),
    _Leg("debit", accounts.PSP_CLEARING, "psp_clearing", "psp_clearing"),
    _Leg("credit", accounts.PSP_CLEARING, "psp_clearing", "psp_clearing"),
    _Leg("credit", accounts.SALES_CLEARING, "sales_clearing", "sales_clearing"),
    _Leg("debit", accounts.PROCESSING_FEES, "payment_processing_fee", "processing_fee"),
    _Leg("debit", accounts.CHARGEBACK_LOSS, "chargeback_loss", "chargeback_loss"),
    _Leg("debit", accounts.CUSTOMER_REFUNDS, "customer_refund", "customer_refund"),
)
_BALANCE_EXPR = "leg_totals[0] - leg_totals[1]"
_POSTED_COLUMN_BY_LEG = {(leg.side, leg.account): leg.posted_column for leg in _LEGS}

# Columns that should be constant within a journal entry, mapped to their distinct count columns.
_DISTINCT_COUNT_COLUMNS = {
    "posting_date": "posting_date_count",
    "source_system": "source_system_count",
    "source_reference_type": "source_reference_type_count",
    "source_reference": "source_reference_count",
    "journal_status": "journal_status_count",
    "_batch_id": "batch_id_count",
}

# The journal entry columns required by summarize_postings.
POSTING_COLUMNS = tuple(
    "journal_entry_id source_reference_type source_reference is_posted posting_date leg_totals".split()
)


def entry_totals(lines: DataFrame) -> DataFrame:
    """Return one row per journal entry, with the values its lines share and its ``leg_totals`` in minor units.

    The totals are packed into one array so that the event and payout branches of a query plan use an identical
    aggregate. Spark then scans and shuffles the ledger, the largest table, only once.
    """
    leg_exprs = (
        whole_total(
            f"{leg.side}_eur_minor",
            leg.account and f"account_code = {literal(leg.account)}",
        )
        for leg in _LEGS
    )
    return lines.groupBy("journal_entry_id").agg(
        *named_columns(
            journal_line_count="count(*)",
            debit_line_count="count_if(debit_eur_minor > 0)",
            credit_line_count="count_if(credit_eur_minor > 0)",
            is_posted=f"bool_and({IS_POSTED})",
            leg_totals=f"array({', '.join(leg_exprs)})",
            lines_disagree=f"coalesce({any_of(f'min({name}) < max({name})' for name in _DISTINCT_COUNT_COLUMNS)}, false)",
            first_created_at="min(created_at)",
            last_created_at="max(created_at)",
            _loaded_at="max(_loaded_at)",
            **{name: unique_value_or_null(name) for name in _DISTINCT_COUNT_COLUMNS},
        )
    )


def expand_entry_totals(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an amount column per leg and distinct value counts to materialized :func:`entry_totals`.

    Six exact distinct counts would expand every line into seven rows. The counts are 0 or 1 for entries with
    consistent lines, so the distinct aggregation runs only on inconsistent entries.
    """
    consistent = entries.filter("NOT lines_disagree").select(
        "*",
        *named_columns(
            **{
                alias: f"CAST({name} IS NOT NULL AS BIGINT)"
                for name, alias in _DISTINCT_COUNT_COLUMNS.items()
            }
        ),
    )
    inconsistent = entries.filter("lines_disagree")
    inconsistent_ids = materialize(
        inconsistent.selectExpr("journal_entry_id AS _entry")
    )
    join_condition = F.expr("journal_entry_id <=> _entry")
    counts = (
        lines.join(broadcast_if_small(inconsistent_ids), join_condition)
        .groupBy("_entry")
        .agg(
            *named_columns(
                **{
                    alias: f"count(DISTINCT {name})"
                    for name, alias in _DISTINCT_COUNT_COLUMNS.items()
                }
            )
        )
    )
    amounts = {
        f"{leg.entry_name}_{leg.side}_eur_amount": from_minor_units(
            f"leg_totals[{index}]"
        )
        for index, leg in enumerate(_LEGS)
    }
    return consistent.unionByName(
        inconsistent.join(counts, join_condition).drop("_entry")
    ).select(
        "*",
        *named_columns(
            **amounts, journal_balance_difference_eur=from_minor_units(_BALANCE_EXPR)
        ),
    )


def summarize_postings(
    entries: DataFrame, reference_type: str | None = None
) -> DataFrame:
    """Aggregate :func:`entry_totals` into one posting summary per source reference.

    Entries whose lines have conflicting references are excluded, and those with conflicting statuses are treated
    as unposted. If ``reference_type`` is given, the result is grouped by the reference alone, so it joins to
    events or payouts without another shuffle.
    """
    keys = (
        ["source_reference"]
        if reference_type
        else ["source_reference_type", "source_reference"]
    )
    type_filter = f"= {literal(reference_type)}" if reference_type else "IS NOT NULL"
    posted_date = value_if("posting_date", "is_posted")
    return (
        entries.filter(
            f"source_reference IS NOT NULL AND source_reference_type {type_filter}"
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                journal_entry_match_count="count(*)",
                posted_journal_entry_count="count_if(is_posted)",
                posted_journal_entry_id=single_match_or_null(
                    "journal_entry_id", "is_posted"
                ),
                posted_posting_date=single_match_or_null("posting_date", "is_posted"),
                first_posted_date=f"min({posted_date})",
                last_posted_date=f"max({posted_date})",
                posted_journal_balance_difference_eur=from_minor_units(
                    f"sum({value_if(_BALANCE_EXPR, 'is_posted')})"
                ),
                **{
                    leg.posted_column: from_minor_units(
                        whole_total(f"leg_totals[{index}]", "is_posted")
                    )
                    for index, leg in enumerate(_LEGS)
                },
            )
        )
    )


def _with_posting_summary(
    df: DataFrame, summary: DataFrame, key: str, date_column: str
) -> DataFrame:
    summary = summary.withColumnsRenamed(
        {
            "journal_entry_match_count": "_entries",
            "posted_journal_entry_count": "_posted_entries",
        }
    )
    return join_summary(df, summary, key, "source_reference").select(
        "*",
        *named_columns(
            journal_entry_match_count="coalesce(_entries, 0)",
            posted_journal_entry_count="coalesce(_posted_entries, 0)",
            accounting_posting_delay_days=f"datediff(posted_posting_date, {date_column})",
        ),
    )


def with_event_postings(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Join EUR-valued events to :func:`summarize_postings` output and compare amounts on the expected accounts."""
    columns = {}
    for side in ("debit", "credit"):
        expected = accounts.accounts_by_event_type(side)
        posted_column = f"ledger_expected_{side}_eur_amount"
        columns |= {
            f"expected_{side}_account_code": case_when(
                "event_type",
                {
                    event_type: literal(account)
                    for event_type, account in expected.items()
                },
            ),
            posted_column: case_when(
                "event_type",
                {
                    event_type: _POSTED_COLUMN_BY_LEG[side, account]
                    for event_type, account in expected.items()
                },
            ),
            f"ledger_{side}_minus_expected_amount_eur": to_money(
                f"{zero_if_null(posted_column)} - event_amount_eur"
            ),
        }
    joined = _with_posting_summary(events, postings, "financial_event_id", "event_date")
    return joined.select("*", *named_columns(**columns))


def with_settlement_postings(settlements: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each staged payout's bank, fee and clearing postings and their differences from its net, fee and gross."""
    postings = summarize_postings(entries, "SETTLEMENT")
    return _with_posting_summary(
        settlements, postings, "settlement_id", "settlement_date"
    ).select(
        "*",
        *named_columns(
            ledger_bank_debit_eur_amount=zero_if_null(
                _POSTED_COLUMN_BY_LEG["debit", accounts.BANK]
            ),
            ledger_fee_debit_eur_amount=zero_if_null(
                _POSTED_COLUMN_BY_LEG["debit", accounts.PROCESSING_FEES]
            ),
            ledger_psp_clearing_credit_eur_amount=zero_if_null(
                _POSTED_COLUMN_BY_LEG["credit", accounts.PSP_CLEARING]
            ),
            ledger_bank_minus_expected_amount_eur=to_money(
                "ledger_bank_debit_eur_amount - net_payout_amount"
            ),
            ledger_fee_minus_expected_amount_eur=to_money(
                "ledger_fee_debit_eur_amount - fee_amount"
            ),
            ledger_clearing_minus_expected_amount_eur=to_money(
                "ledger_psp_clearing_credit_eur_amount - gross_amount"
            ),
        ),
    )
