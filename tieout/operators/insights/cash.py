"""Cash flow analyses: invoice-to-cash progress, settlement backlog history and the trial balance."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import whole_total
from tieout.functions.money import from_minor_units, to_money
from tieout.functions.sql import (
    first_matching_label,
    literal,
    named_columns,
    inline_rows,
)
from tieout.operators.joins import lookup_join, join_summary
from tieout.operators.matching import ledger, payouts
from tieout.operators.matching.payments import IS_CAPTURE, with_attempts
from tieout.operators.staging import stage
from tieout.policy import Period, Policy
from tieout.sources.tables import Sources


def trace_invoices(sources: Sources, entries: DataFrame) -> DataFrame:
    """Return the furthest invoice-to-cash stage each invoice reached and the date of its first bank receipt."""

    def with_posted_once_flag(
        df: DataFrame, reference_type: str, join_key: str, flag_col: str
    ) -> DataFrame:
        posting_summary = ledger.summarize_postings(entries, reference_type)
        flags = posting_summary.selectExpr(
            "source_reference", f"posted_journal_entry_count = 1 AS {flag_col}"
        )
        return join_summary(df, flags, join_key, "source_reference")

    settlements = (
        stage("settlements", sources["settlements"])
        .transform(
            with_posted_once_flag, "SETTLEMENT", "settlement_id", "is_payout_posted"
        )
        .transform(payouts.with_receipt, sources["statement_transactions"])
        .selectExpr(
            "settlement_id",
            "eligible_bank_receipt_count = 1 AS is_banked",
            "bank_booking_date",
            "is_payout_posted",
        )
    )
    capture_summary = (
        payouts.with_items(
            sources["financial_events"].filter(IS_CAPTURE), sources["settlement_items"]
        )
        .transform(
            with_posted_once_flag,
            "FINANCIAL_EVENT",
            "financial_event_id",
            "is_capture_posted",
        )
        .transform(lookup_join, settlements, "settlement_id")
        .groupBy("invoice_id")
        .agg(
            *named_columns(
                captures="count(*)",
                any_settled="count(is_banked) > 0",
                any_banked="bool_or(is_banked)",
                any_posted="bool_or(is_banked AND is_capture_posted AND is_payout_posted)",
                cash_date="min(bank_booking_date)",
            )
        )
    )
    stage_expr = first_matching_label(
        POSTED="any_posted",
        BANKED="any_banked",
        SETTLED="any_settled",
        CAPTURED="captures > 0",
        ATTEMPTED="payment_attempt_count > 0",
        otherwise="ISSUED",
    )
    invoices_with_attempts = with_attempts(
        sources["invoices"], sources["payment_attempts"]
    )
    return join_summary(
        invoices_with_attempts, capture_summary, "invoice_id"
    ).selectExpr(
        "invoice_id",
        f"{stage_expr} AS stage",
        "coalesce(captures, 0) AS capture_count",
        "cash_date",
        "datediff(cash_date, invoice_date) AS cash_delay_days",
    )


def backlog_history(
    events: DataFrame,
    items: DataFrame,
    settlements: DataFrame,
    period: Period,
    policy: Policy,
) -> DataFrame:
    """Return the count and amount of unsettled valued events per currency and day of the period.

    To avoid exploding each event into one row per unsettled day, it contributes a positive delta on entering a
    state (pending or overdue) and a negative delta on leaving it. The backlog is the running sum of those deltas.
    """
    payout_dates = (
        lookup_join(
            items,
            settlements.select("settlement_id", "settlement_date"),
            "settlement_id",
        )
        .groupBy("financial_event_id")
        .agg(*named_columns(paid_on="min(settlement_date)"))
    )
    overdue_date = f"date_add(event_date, {policy.settlement_days + 1})"
    period_end_exclusive = f"date_add({literal(period.end)}, 1)"
    state_intervals = (
        join_summary(
            events.filter(f"event_date <= {literal(period.end)}"),
            payout_dates,
            "financial_event_id",
        )
        .groupBy("currency", "event_date", "paid_on")
        .agg(
            *named_columns(
                events="count(*)", amount="coalesce(sum(signed_event_amount_eur), 0)"
            )
        )
        .selectExpr(
            "*",
            inline_rows(
                {
                    "state": "'pending'",
                    "enters": "event_date",
                    "leaves": f"least({overdue_date}, paid_on)",
                },
                {"state": "'overdue'", "enters": overdue_date, "leaves": "paid_on"},
            ),
        )
        .select(
            "*",
            *named_columns(
                first_day=f"greatest(enters, {literal(period.start)})",
                gone=f"least(leaves, {period_end_exclusive})",
            ),
        )
        .filter("first_day < gone")
    )
    measures = {
        f"{state}_{suffix}": whole_total(f"sign * {value_col}", f"state = '{state}'")
        for suffix, value_col in (("count", "events"), ("amount_eur", "amount"))
        for state in ("pending", "overdue")
    }
    window_spec = "PARTITION BY currency ORDER BY day"
    return (
        state_intervals.selectExpr(
            "*",
            inline_rows(
                {"day": "first_day", "sign": "1"}, {"day": "gone", "sign": "-1"}
            ),
        )
        .groupBy("currency", "day")
        .agg(*named_columns(**measures))
        .select(
            "currency",
            "day",
            *named_columns(
                next_change=f"lead(day) OVER ({window_spec})",
                **{name: f"sum({name}) OVER ({window_spec})" for name in measures},
            ),
        )
        .filter("pending_count + overdue_count > 0")
        .selectExpr(
            "explode(sequence(day, next_change - 1)) AS backlog_date",
            "currency",
            *(
                name if name.endswith("_count") else f"{to_money(name)} AS {name}"
                for name in measures
            ),
        )
    )


def trial_balance(lines: DataFrame) -> DataFrame:
    """Return daily movements and running balances per account. The window processes one row per account and day."""
    return (
        lines.filter(f"{ledger.IS_POSTED} AND posting_date IS NOT NULL")
        .groupBy("account_code", "posting_date")
        .agg(
            *named_columns(
                line_count="count(*)",
                debit=whole_total("debit_eur_minor"),
                credit=whole_total("credit_eur_minor"),
            )
        )
        .selectExpr(
            "*",
            "sum(debit - credit) OVER (PARTITION BY account_code ORDER BY posting_date) AS balance",
        )
        .select(
            "account_code",
            "posting_date",
            "line_count",
            *named_columns(
                opening_balance_eur=from_minor_units("balance - debit + credit"),
                debit_amount_eur=from_minor_units("debit"),
                credit_amount_eur=from_minor_units("credit"),
                closing_balance_eur=from_minor_units("balance"),
            ),
        )
    )
