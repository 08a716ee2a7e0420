"""Reconcile the payment provider clearing account and publish the result."""

from pyspark.sql import DataFrame

from tieout.errors import DataTestError
from tieout.functions.aggregates import total
from tieout.functions.sql import named_columns
from tieout.operators.insights.clearing import clearing_lines, explain_balance
from tieout.plans.books import Books
from tieout.sources.store import TableStore


def reconcile_clearing_balance(books: Books, store: TableStore) -> DataFrame:
    """Publish the ``items`` that explain the balance on the as-of date and their ``totals`` by cause; return the items.

    Raises:
        DataTestError: The items do not sum to the ledger balance. Nothing is published in that case.
    """
    as_of = books.policy.as_of
    items = store.replace(
        "items", explain_balance(books.events_with_fx, books.sources, as_of)
    )
    totals_by_cause = items.groupBy("cause").agg(
        *named_columns(item_count="count(*)", amount_eur=total("amount_eur"))
    )
    (items_total,) = (
        store.replace("totals", totals_by_cause).selectExpr(total("amount_eur")).first()
    )
    (ledger_balance,) = (
        clearing_lines(books.sources["journal_lines"], as_of)
        .selectExpr(total("posted"))
        .first()
    )
    if items_total != ledger_balance:
        raise DataTestError(
            f"the items add up to {items_total} EUR, but the clearing account holds {ledger_balance} EUR"
        )
    store.commit(as_of=str(as_of), balance_eur=str(ledger_balance))
    return items
