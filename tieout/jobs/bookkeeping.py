"""Generate the expected invoices, payout items, payouts, journal lines, or a full set of shadow books.

Rows that cannot be processed never fail a job. They are published alongside its output as ``errors``. The two
posting jobs may share a ledger, so they use separate error tables: ``event_errors`` and ``settlement_errors``.
"""

from collections import ChainMap
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tieout.functions.dates import within
from tieout.functions.sql import literal, named_columns
from tieout.operators import merge
from tieout.operators.expected import billing, postings, pricing
from tieout.parallel import run_concurrently
from tieout.plans.books import Books
from tieout.policy import Period, Terms
from tieout.sources.catalog import TABLES
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources


def get_events_with_rates(books: Books) -> DataFrame:
    """Return the financial events with the FX rate used to price and post them."""
    return pricing.with_booking_rate(
        books.sources["financial_events"], books.staged("fx_rates")
    )


def _append_new_rows(
    store: TableStore, name: str, df: DataFrame, key: str, **errors: DataFrame
) -> DataFrame:
    """Append rows whose key is not in the table yet, overwrite the error tables, and return the full table."""
    new_rows = merge.unseen(df, store[name], key) if name in store else df
    run_concurrently(
        store.spark,
        lambda: store.append(name, new_rows),
        lambda: store.replace_all(errors),
    )
    store.commit()
    return store[name]


def _overwrite_tables(store: TableStore, **tables: DataFrame) -> dict[str, DataFrame]:
    stored = store.replace_all(tables)
    store.commit()
    return stored


def schedule_billing(sources: Sources, store: TableStore, period: Period) -> DataFrame:
    """Publish the period's billing ``schedule`` and return it."""
    billing_inputs = sources["subscriptions"], sources["products"]
    schedule = billing.build_billing_schedule(*billing_inputs, period).select(
        "subscription_id", "invoice_date", "period_no"
    )
    return _overwrite_tables(
        store,
        schedule=schedule,
        errors=billing.find_unschedulable_subscriptions(*billing_inputs),
    )["schedule"]


def issue_invoices(
    sources: Sources, store: TableStore, period: Period, tax_rate: Decimal
) -> DataFrame:
    """Append the period's new invoices to ``invoices`` and return all invoices for the period."""
    schedule = billing.build_billing_schedule(
        sources["subscriptions"], sources["products"], period
    )
    unpriced = schedule.filter("list_price_minor IS NULL").selectExpr(
        "subscription_id", "invoice_date", "product_id", "'NO_PRICE' AS reason"
    )
    invoices = _append_new_rows(
        store,
        "invoices",
        billing.price_invoices(schedule, tax_rate),
        "invoice_id",
        errors=unpriced,
    )
    return invoices.filter(within("invoice_date", period))


def price_events(books: Books, store: TableStore, terms: Terms) -> DataFrame:
    """Publish and return the expected payout ``items`` for the events."""
    events = get_events_with_rates(books)
    return _overwrite_tables(
        store,
        items=pricing.price_items(events, terms),
        errors=pricing.find_unbookable_events(events),
    )["items"]


def publish_settlements(books: Books, store: TableStore, terms: Terms) -> DataFrame:
    """Publish the expected ``settlements`` and ``settlement_items`` for the events, and return the payout batches."""
    items = pricing.price_items(get_events_with_rates(books), terms)
    calendar = materialize(pricing.build_payout_calendar(items))
    batches = pricing.build_payout_batches(calendar)
    _overwrite_tables(
        store,
        settlements=pricing.build_payout_headers(calendar),
        settlement_items=pricing.build_settlement_items(items, calendar),
        errors=batches.filter("settlement_date IS NULL").selectExpr(
            "*", "'NET_NOT_POSITIVE' AS reason"
        ),
    )
    return batches


def post_events(books: Books, store: TableStore, terms: Terms) -> DataFrame:
    """Append ``journal_lines`` for events not yet posted to the store, and return all event lines."""
    events = get_events_with_rates(books)
    lines = postings.build_event_journals(events, terms)
    posted = _append_new_rows(
        store,
        "journal_lines",
        lines,
        "journal_entry_id",
        event_errors=pricing.find_unbookable_events(events),
    )
    return posted.filter("source_reference_type = 'FINANCIAL_EVENT'")


def post_settlements(
    settlements: DataFrame, store: TableStore, terms: Terms
) -> DataFrame:
    """Append ``journal_lines`` for payouts not yet posted to the store, and return all payout lines."""
    lines = postings.build_settlement_journals(settlements, terms)
    errors = postings.find_unpostable_settlements(settlements)
    posted = _append_new_rows(
        store, "journal_lines", lines, "journal_entry_id", settlement_errors=errors
    )
    return posted.filter("source_reference_type = 'SETTLEMENT'")


def build_shadow_books(
    books: Books, store: TableStore, terms: Terms, carry_forward: bool = True
) -> Books:
    """Derive the payouts, bank statement and ledger from the events alone and publish them as source tables.

    Any reconciliation exception left in the returned books originates in billing or in the events, not downstream.
    Without ``carry_forward``, a day with a zero or negative net amount becomes a separate pending payout.
    """
    events = get_events_with_rates(books)
    items = pricing.price_items(events, terms)
    calendar = materialize(pricing.build_payout_calendar(items))
    if not carry_forward:
        calendar = calendar.selectExpr(
            "* EXCEPT (settlement_date)", "eligible_date AS settlement_date"
        )
    settlements = pricing.build_payout_headers(calendar)
    derived_tables = {
        "settlements": settlements,
        "settlement_items": pricing.build_settlement_items(items, calendar),
        "statement_transactions": pricing.build_expected_receipts(settlements, terms),
        "journal_lines": postings.build_event_journals(events, terms).union(
            postings.build_settlement_journals(settlements, terms)
        ),
    }
    now = literal(datetime.now(UTC))
    constant_columns = {
        "counterparty": "'PSP'",
        "created_at": now,
        "_loaded_at": now,
        "_batch_id": "'SHADOW'",
    }
    stored = _overwrite_tables(
        store,
        **{
            name: df.select("*", *named_columns(**constant_columns)).selectExpr(
                *TABLES[name].stored_columns
            )
            for name, df in derived_tables.items()
        },
    )
    return Books(ChainMap(stored, books.sources), books.policy)
