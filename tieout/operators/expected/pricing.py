"""Compute the expected settlement items, payout batches and bank receipts from financial events."""

from pyspark.sql import DataFrame

from tieout.accounts import EVENT_POSTINGS
from tieout.functions.dates import utc_date
from tieout.functions.money import (
    RATE_TYPE,
    from_basis_points,
    scale_minor_units,
    signed_amount,
)
from tieout.functions.sql import any_of, first_matching_label, named_columns, is_in
from tieout.operators.joins import broadcast_if_small, lookup_join
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.matching.valuation import with_reference_rate
from tieout.policy import Terms

_IS_KNOWN_TYPE = f"coalesce({is_in('event_type', EVENT_POSTINGS)}, false)"


def with_booking_rate(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the FX ``rate`` used to price and post source events, and ``obstacle``, the reason if that is not possible.

    Unlike in valuation, EUR events do not require a published rate.
    """
    return with_reference_rate(
        events.selectExpr("*", f"{utc_date('event_at')} AS event_date"), rates
    ).select(
        "*",
        *named_columns(
            rate=f"IF(currency = 'EUR', CAST(1 AS {RATE_TYPE}), reference_fx_rate)",
            obstacle=first_matching_label(
                UNKNOWN_TYPE=f"NOT {_IS_KNOWN_TYPE}",
                NO_TIME="event_at IS NULL",
                NO_AMOUNT="amount_minor IS NULL",
                NO_RATE="rate IS NULL",
            ),
        ),
    )


def find_unbookable_events(events_with_rates: DataFrame) -> DataFrame:
    """Return events that cannot be priced or posted, with the reason."""
    return events_with_rates.filter("obstacle IS NOT NULL").selectExpr(
        "financial_event_id", "obstacle AS reason"
    )


def _gross_expr(amount_minor: str) -> str:
    return signed_amount(scale_minor_units(amount_minor, "psp_fx_rate"))


def _fee_expr(terms: Terms) -> str:
    variable_fee = scale_minor_units(
        "abs(settlement_gross_eur_minor)", from_basis_points(terms.fee_bps)
    )
    return f"IF({IS_CAPTURE}, {variable_fee} + {terms.fixed_fee_minor}, 0)"


def price_items(events_with_rates: DataFrame, terms: Terms) -> DataFrame:
    """Compute the expected settlement item for each bookable event."""
    rate_after_spread = (
        f"CAST(rate * {from_basis_points(10_000 - terms.spread_bps)} AS {RATE_TYPE})"
    )
    return events_with_rates.filter("obstacle IS NULL").select(
        "financial_event_id",
        *named_columns(
            eligible_date=f"date_add(event_date, {terms.payout_delay_days})",
            transaction_currency="currency",
            transaction_amount_minor="amount_minor",
            psp_fx_rate=f"IF(currency = 'EUR', rate, {rate_after_spread})",
            settlement_gross_eur_minor=_gross_expr("amount_minor"),
            fee_eur_minor=_fee_expr(terms),
            settlement_net_eur_minor="settlement_gross_eur_minor - fee_eur_minor",
        ),
    )


def build_payout_calendar(items: DataFrame) -> DataFrame:
    """Aggregate priced items by ``eligible_date`` and assign each date its settlement date.

    A batch with a zero or negative net is carried forward to the next date. The cumulative amount paid equals
    the maximum running net so far, so a payout occurs exactly when the running net reaches a new positive
    maximum, and no loop is needed. The windows process one row per calendar day, regardless of the item count.
    """
    order_by_date = "ORDER BY eligible_date"
    previous_max_net = f"greatest(0, max(running_net) OVER ({order_by_date} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"
    return (
        items.groupBy("eligible_date")
        .agg(
            *named_columns(
                items="count(*)",
                gross="sum(settlement_gross_eur_minor)",
                fee="sum(fee_eur_minor)",
                net="sum(settlement_net_eur_minor)",
            )
        )
        .selectExpr("*", f"sum(net) OVER ({order_by_date}) AS running_net")
        .selectExpr(
            "*", f"IF(running_net > {previous_max_net}, eligible_date, NULL) AS pays_on"
        )
        .selectExpr("*", f"min(pays_on) OVER ({order_by_date} DESC) AS settlement_date")
    )


def build_payout_batches(calendar: DataFrame) -> DataFrame:
    """Return one row per payout. Items carried forward past the last date are grouped under a null date."""
    return calendar.groupBy("settlement_date").agg(
        *named_columns(
            first_eligible_date="min(eligible_date)",
            item_count="sum(items)",
            gross_amount_minor="sum(gross)",
            fee_amount_minor="sum(fee)",
            net_payout_minor="sum(net)",
        )
    )


_SETTLEMENT_ID = "concat('STL-', settlement_date) AS settlement_id"


def build_payout_headers(calendar: DataFrame) -> DataFrame:
    """Return dated payouts in the provider's ``settlements`` schema. Only a positive net is marked ``PAID``."""
    return (
        build_payout_batches(calendar)
        .filter("settlement_date IS NOT NULL")
        .selectExpr(
            _SETTLEMENT_ID,
            "settlement_date",
            "'EUR' AS settlement_currency",
            "gross_amount_minor",
            "fee_amount_minor",
            "net_payout_minor",
            "IF(net_payout_minor > 0, 'PAID', 'PENDING') AS status",
            "concat('PAYOUT-', settlement_date) AS bank_reference",
        )
    )


def build_settlement_items(items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the priced items assigned to a payout, in the provider's ``settlement_items`` schema."""
    payouts = calendar.filter("settlement_date IS NOT NULL").selectExpr(
        "eligible_date", _SETTLEMENT_ID
    )
    return lookup_join(
        items, broadcast_if_small(payouts), "eligible_date", how="inner"
    ).selectExpr(
        "concat('STI-', financial_event_id) AS settlement_item_id",
        "settlement_id",
        "* EXCEPT (eligible_date, settlement_id)",
    )


def build_expected_receipts(settlements: DataFrame, terms: Terms) -> DataFrame:
    """Build the expected bank receipt, a booked EUR credit, for each ``PAID`` payout."""
    return settlements.filter("status = 'PAID'").selectExpr(
        "concat('BANK-', settlement_id) AS bank_transaction_id",
        "settlement_id",
        f"date_add(settlement_date, {terms.bank_delay_days}) AS booking_date",
        "booking_date AS value_date",
        "'CREDIT' AS direction",
        "'EUR' AS currency",
        "net_payout_minor AS amount_minor",
        "bank_reference AS payment_reference",
        "'BOOKED' AS status",
    )


def find_mischarged_items(
    items: DataFrame, events: DataFrame, terms: Terms
) -> DataFrame:
    """Return items whose gross, fee or net is inconsistent with the provider's FX rate and the agreed fees."""
    event_types = events.filter(_IS_KNOWN_TYPE).selectExpr(
        "financial_event_id", "event_type"
    )
    diff_exprs = {
        "gross_gap_minor": "settlement_gross_eur_minor - expected_gross_minor",
        "fee_gap_minor": "fee_eur_minor - expected_fee_minor",
        "net_gap_minor": "settlement_net_eur_minor - (settlement_gross_eur_minor - fee_eur_minor)",
    }
    return (
        lookup_join(items, event_types, "financial_event_id", how="inner")
        .select(
            "settlement_item_id",
            "settlement_id",
            "financial_event_id",
            *named_columns(
                expected_gross_minor=_gross_expr("transaction_amount_minor"),
                expected_fee_minor=_fee_expr(terms),
                **diff_exprs,
            ),
        )
        .filter(any_of(f"NOT {diff_col} <=> 0" for diff_col in diff_exprs))
    )
