"""Streaming jobs must match the equivalent batch query, even with out-of-order micro-batches and a restart."""

import random

import pytest

from tests.scenarios import SourceDataBuilder
from tests.support import (
    bag,
    delivery_records,
    get_data_files,
    count_scanned_rows,
    build_run_files,
    write_table,
    write_tables,
)
from tieout.queries import sql, streams
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore

# Streaming source tables for each job.
STREAMING_INPUTS = {
    "stream_event_ingest": ["delivery_records"],
    "stream_invoice_upsert": ["delivery_records"],
    "stream_daily_eur_volume": ["financial_events"],
    "stream_journal_balance": ["journal_lines"],
    "stream_settlement_matching": [
        "financial_events",
        "settlement_items",
        "settlements",
    ],
    "stream_bank_matching": ["settlements", "statement_transactions"],
}
INGESTED_FILES = {
    "stream_event_ingest": "psp/financial_events.csv",
    "stream_invoice_upsert": "billing/invoices.csv",
}
NUM_MICRO_BATCHES = 3


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    source_dir = tmp_path / "journal_lines.parquet"
    source_dir.mkdir()
    assert (
        streams.stream_journal_balance(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).count()
        == 0
    )
    write_table(source_dir / "first.parquet", [{"debit_eur_minor": 2}], "journal_lines")
    assert (
        streams.stream_journal_balance(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).count()
        == 1
    )


def generate_sequential_sales():
    """Yield the table rows and delivery records for one sale at a time, with sequential IDs across sales."""
    builder = SourceDataBuilder()
    for run_id in "ABC":
        row_counts = {name: len(rows) for name, rows in builder.tables.items()}
        builder.sale()
        tables = {
            name: rows[row_counts[name] :] for name, rows in builder.tables.items()
        }
        yield tables | {
            "delivery_records": delivery_records(**{run_id: build_run_files(**tables)})
        }


@pytest.mark.parametrize(
    "name", [*INGESTED_FILES, "stream_settlement_matching", "stream_bank_matching"]
)
def test_micro_batch_does_not_read_or_rewrite_unrelated_files(
    spark, tmp_path, monkeypatch, name
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    sales = generate_sequential_sales()
    write_tables(
        landing_dir,
        **{
            table: rows
            for table, rows in next(sales).items()
            if table not in STREAMING_INPUTS[name]
        },
    )

    def run_micro_batch(batch_id):
        sale = next(sales)
        for table in STREAMING_INPUTS[name]:
            write_table(
                landing_dir / f"{table}.parquet" / f"{batch_id}.parquet",
                sale[table],
                table,
            )
        return getattr(streams, name)(spark, landing_dir, output_dir=output_dir).count()

    def get_stored_files():
        return {
            file
            for df in TableStore(spark, output_dir).values()
            for file in get_data_files(df)
        }

    count_before = run_micro_batch(1)
    files_before = get_stored_files()
    lookup_dfs = []
    original_near = SortedTable.near

    def capture_lookup(table, keys):
        lookup_dfs.append(original_near(table, keys))
        return lookup_dfs[-1]

    monkeypatch.setattr(SortedTable, "near", capture_lookup)
    assert run_micro_batch(2) == count_before + 1
    assert lookup_dfs and all(
        count_scanned_rows(df) == df.count() and not get_data_files(df) & files_before
        for df in lookup_dfs
    )
    assert files_before < get_stored_files()


def test_new_balanced_entries_write_no_output_files(spark, tmp_path):
    def run_micro_batch(batch_id, *lines):
        rows = [
            {"journal_entry_id": entry_id, "debit_eur_minor": cents}
            for entry_id, cents in lines
        ]
        write_table(
            tmp_path / "journal_lines.parquet" / f"{batch_id}.parquet",
            rows,
            "journal_lines",
        )
        unbalanced_df = streams.stream_journal_balance(
            spark, tmp_path, output_dir=tmp_path / "out"
        )
        return bag(unbalanced_df.select("journal_entry_id")), set(
            (tmp_path / "out" / "unbalanced_entries").iterdir()
        )

    first_result = run_micro_batch(0, ("broken", 5))
    assert run_micro_batch(1, ("sound", 7), ("sound", -7)) == first_result
    assert first_result[0] and not run_micro_batch(2, ("broken", -5))[0]


def test_stream_periodically_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tieout.streaming.sink.BATCHES_PER_COMPACTION", 2)
    for entry_id in "ab":
        rows = [{"journal_entry_id": entry_id, "debit_eur_minor": 5}]
        write_table(
            tmp_path / "journal_lines.parquet" / f"{entry_id}.parquet",
            rows,
            "journal_lines",
        )
        unbalanced_df = streams.stream_journal_balance(
            spark, tmp_path, output_dir=tmp_path / "out"
        )
    assert unbalanced_df.count() == 2 and len(get_data_files(unbalanced_df)) == 1
