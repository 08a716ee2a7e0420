"""Streaming aggregations. Spark's state store holds the totals, and each micro-batch upserts only updated groups."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import total, whole_total
from tieout.functions.dates import utc_date
from tieout.functions.money import from_minor_units
from tieout.functions.sql import literal, named_columns
from tieout.operators.matching.valuation import with_eur_value
from tieout.operators.staging import stage
from tieout.policy import Policy
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore
from tieout.streaming.sink import write_stream_to_store

_VOLUME_KEY = ("event_date", "currency", "event_type")


def track_daily_volume(
    events_df: DataFrame,
    fx_rates_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain total and late-arriving event counts and amounts by date, currency and event type.

    An event is late if its UTC load date is more than one day after its event date.
    """
    is_late = f"datediff({utc_date('_loaded_at')}, event_date) > 1"
    daily_totals_df = (
        with_eur_value(
            stage("financial_events", events_df), stage("fx_rates", fx_rates_df)
        )
        .groupBy(*_VOLUME_KEY)
        .agg(
            *named_columns(
                event_count="count(*)",
                unvalued_count="count_if(event_amount_eur IS NULL)",
                event_amount=total("event_amount"),
                signed_event_amount_eur=total("signed_event_amount_eur"),
                late_count=f"count_if({is_late})",
                late_amount_eur=total("signed_event_amount_eur", is_late),
            )
        )
    )

    def upsert_batch(updates_df: DataFrame, store: TableStore) -> None:
        SortedTable(store, "daily_volume", _VOLUME_KEY).merge(updates_df)

    return write_stream_to_store(
        daily_totals_df, output_dir, upsert_batch, trigger_interval
    )["daily_volume"]


def track_unbalanced_entries(
    journal_lines_df: DataFrame,
    output_dir: str,
    policy: Policy,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain a table of unbalanced journal entries from a stream of journal lines."""
    total_debit = whole_total("debit_eur_minor")
    total_credit = whole_total("credit_eur_minor")
    entry_totals_df = journal_lines_df.groupBy("journal_entry_id").agg(
        *named_columns(
            line_count="count(*)",
            total_debit_eur_amount=from_minor_units(total_debit),
            total_credit_eur_amount=from_minor_units(total_credit),
            journal_balance_difference_eur=from_minor_units(
                f"{total_debit} - {total_credit}"
            ),
        )
    )
    is_balanced = (
        f"abs(journal_balance_difference_eur) <= {literal(policy.amount_tolerance)}"
    )

    def upsert_batch(updates_df: DataFrame, store: TableStore) -> None:
        SortedTable(store, "unbalanced_entries", ["journal_entry_id"]).merge(
            updates_df, remove_if=is_balanced
        )

    return write_stream_to_store(
        entry_totals_df, output_dir, upsert_batch, trigger_interval
    )["unbalanced_entries"]
