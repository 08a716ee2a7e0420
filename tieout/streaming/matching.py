"""Match records across streams that may arrive out of order and arbitrarily late.

A stream-stream join would need a watermark to emit unmatched rows, and would keep all of a payout's items in
one state partition. Instead, each stream is appended to a state table sorted by its join key. Each micro-batch
reads only the key ranges that it may affect, and rematches those rows using the same operators as the
batch models.
"""

from pyspark.sql import DataFrame

from tieout.functions.sql import first_matching_label, literal
from tieout.operators.joins import broadcast_if_small, lookup_join, union_all
from tieout.operators.matching import payouts
from tieout.operators.merge import prefilter_by_keys
from tieout.operators.staging import stage
from tieout.parallel import map_concurrently
from tieout.policy import Policy
from tieout.sources.scratch import materialize
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore
from tieout.streaming.sink import write_stream_to_store


def _union_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, with one struct column per input, so that they share a single checkpoint and commit."""
    return union_all(
        (df.selectExpr(f"struct(*) AS {name}") for name, df in streams.items()),
        fill_missing=True,
    )


def _open_state_tables(
    store: TableStore, **keys_by_table: list[str]
) -> dict[str, SortedTable]:
    return {
        name: SortedTable(store, name, key_columns)
        for name, key_columns in keys_by_table.items()
    }


def _append_to_state_tables(
    batch_df: DataFrame, state_tables: dict[str, SortedTable]
) -> dict[str, DataFrame]:
    """Append each stream's rows in a unioned micro-batch to its state table, and return the new rows by stream."""

    def append_rows(name: str) -> DataFrame:
        return state_tables[name].append(
            batch_df.filter(f"{name} IS NOT NULL").selectExpr(f"{name}.*")
        )

    return map_concurrently(batch_df.sparkSession, append_rows, batch_df.columns)


def _filter_by_keys(df: DataFrame, join_key: str, keys_df: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        broadcast_if_small(keys_df.distinct()),
        join_key,
        keys_df.columns[0],
        "left_semi",
    )


def _within_grace_period_expr(date_column: str, grace_days: int, policy: Policy) -> str:
    return f"datediff({literal(policy.as_of)}, {date_column}) <= {grace_days}"


def match_settlements(
    events_df: DataFrame,
    items_df: DataFrame,
    settlements_df: DataFrame,
    output_dir: str,
    policy: Policy,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update each event's settlement state as events, payout items and payout headers arrive."""
    event_key = "financial_event_id"
    is_due = f"event_date <= {literal(policy.as_of)}"
    stream_df = _union_streams(
        events=stage("financial_events", events_df)
        .filter(is_due)
        .select(event_key, "event_date"),
        items=items_df.drop("transaction_currency", "_loaded_at", "_batch_id"),
        headers=stage("settlements", settlements_df),
    )
    state_expr = first_matching_label(
        PENDING=f"settlement_count = 0 AND {_within_grace_period_expr('event_date', policy.settlement_days, policy)}",
        MISSING="settlement_count = 0",
        AMBIGUOUS="settlement_count > 1",
        UNDATED="settlement_delay_days IS NULL",
        LATE=f"settlement_delay_days > {policy.settlement_days}",
        otherwise="SETTLED",
    )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        target_table = SortedTable(store, "settlement_states", [event_key])
        state_tables = _open_state_tables(
            store,
            events=[event_key],
            items=[event_key, "settlement_item_id"],
            headers=["settlement_id"],
            payout_events=["settlement_id", event_key],
        )
        new_dfs = _append_to_state_tables(batch_df, state_tables)
        state_tables["payout_events"].append(
            new_dfs["items"].select("settlement_id", event_key)
        )
        affected_events_df, affected_items_df, headers_df = (
            new_dfs["events"],
            new_dfs["items"],
            new_dfs["headers"],
        )
        if target_table.exists():
            header_keys_df = headers_df.select("settlement_id")
            payout_events_df = _filter_by_keys(
                state_tables["payout_events"].near(header_keys_df),
                "settlement_id",
                header_keys_df,
            )
            event_keys_df = union_all(
                df.select(event_key)
                for df in (affected_events_df, affected_items_df, payout_events_df)
            )
            affected_keys_df = materialize(event_keys_df.distinct())
            affected_events_df = _filter_by_keys(
                state_tables["events"].near(affected_keys_df),
                event_key,
                affected_keys_df,
            )
            affected_items_df = materialize(
                _filter_by_keys(
                    state_tables["items"].near(affected_keys_df),
                    event_key,
                    affected_keys_df,
                )
            )
            headers_df = state_tables["headers"].near(
                affected_items_df.select("settlement_id")
            )
        matched_df = payouts.with_payout(
            payouts.with_items(affected_events_df, affected_items_df), headers_df
        )
        output_columns = (
            event_key,
            "event_date",
            "settlement_count",
            "settlement_id",
            "settlement_delay_days",
        )
        target_table.merge(
            matched_df.selectExpr(*output_columns, f"{state_expr} AS settlement_state")
        )

    return write_stream_to_store(
        stream_df, output_dir, process_batch, trigger_interval
    )["settlement_states"]


def match_receipts(
    settlements_df: DataFrame,
    statement_df: DataFrame,
    output_dir: str,
    policy: Policy,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update each paid payout's cash state as payouts and bank statement lines arrive."""
    is_due = (
        f"settlement_status = 'PAID' AND settlement_date <= {literal(policy.as_of)}"
    )
    stream_df = _union_streams(
        payouts=stage("settlements", settlements_df).filter(is_due),
        receipts=statement_df.filter(payouts.IS_RECEIPT),
    )
    state_expr = first_matching_label(
        PENDING=f"receipt_count = 0 AND {_within_grace_period_expr('settlement_date', policy.bank_days, policy)}",
        MISSING="receipt_count = 0",
        AMBIGUOUS="receipt_count > 1",
        UNCHECKED="difference_amount_eur IS NULL",
        MISMATCH=f"abs(difference_amount_eur) > {literal(policy.amount_tolerance)}",
        otherwise="RECEIVED",
    )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        target_table = SortedTable(store, "cash_states", ["settlement_id"])
        state_tables = _open_state_tables(
            store,
            payouts=["bank_reference", "settlement_id"],
            receipts=["payment_reference", "bank_transaction_id"],
        )
        new_dfs = _append_to_state_tables(batch_df, state_tables)
        affected_payouts_df = new_dfs["payouts"]
        receipts_df = new_dfs["receipts"]
        if target_table.exists():
            receipt_refs_df = receipts_df.select("payment_reference")
            credited_payouts_df = _filter_by_keys(
                state_tables["payouts"].near(receipt_refs_df),
                "bank_reference",
                receipt_refs_df,
            )
            affected_payouts_df = materialize(
                affected_payouts_df.unionByName(credited_payouts_df).distinct()
            )
            payout_refs_df = affected_payouts_df.selectExpr(
                "bank_reference AS payment_reference"
            )
            receipts_df = prefilter_by_keys(
                state_tables["receipts"].near(payout_refs_df),
                payout_refs_df,
                "payment_reference",
            )
        target_table.merge(
            payouts.with_receipt(affected_payouts_df, receipts_df).selectExpr(
                "settlement_id",
                "eligible_bank_receipt_count AS receipt_count",
                "bank_transaction_id",
                "bank_minus_settlement_amount AS difference_amount_eur",
                f"{state_expr} AS cash_state",
            )
        )

    return write_stream_to_store(
        stream_df, output_dir, process_batch, trigger_interval
    )["cash_states"]
