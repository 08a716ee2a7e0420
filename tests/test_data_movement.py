"""Tests that full-table jobs avoid redundant computation, shuffles and scans."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, bag
from tieout import Books
from tieout.jobs import layers, refresh
from tieout.operators.ordering import with_row_number
from tieout.policy import DEFAULT_POLICY
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore

PAYOUTS = "settlement_reconciliation"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans, original_write = {}, TableStore._write

    def capture_plan(store, name, writer, *options):
        plans[name] = get_executed_plan(writer._df)
        return original_write(store, name, writer, *options)

    monkeypatch.setattr(TableStore, "_write", capture_plan)
    return plans


def test_fact_tables_are_zstd_compressed_and_not_shuffled_by_month(
    spark, tmp_path, tangled_dir, written_plans
):
    store = TableStore(spark, tmp_path)
    layers._write_models(Books.open(spark, tangled_dir), store, [PAYOUTS])
    assert "partitioning(month" not in written_plans[PAYOUTS]
    assert all(
        "/month=" in file and ".zstd." in file for file in store[PAYOUTS].inputFiles()
    )
    assert all(".zstd." in file for file in materialize(spark.range(3)).inputFiles())
    assert_matches_sql(store[PAYOUTS], tangled_dir, PAYOUTS)


def has_sorted_files(df, key_column):
    keys_per_file = (
        pq.ParquetFile(file.removeprefix("file://")).read()[key_column].to_pylist()
        for file in df.inputFiles()
    )
    return all(file_keys == sorted(file_keys) for file_keys in keys_per_file)


def test_rebuild_writes_sorted_fact_files_without_range_repartitioning(
    spark, tmp_path, tangled_dir, written_plans
):
    store = TableStore(spark, tmp_path / "marts")
    refresh_job = refresh._IncrementalRefresh(
        TableStore(spark, tmp_path / "warehouse"),
        store,
        DEFAULT_POLICY,
        [PAYOUTS],
        None,
    )
    refresh_job._rebuild(
        PAYOUTS, Books.open(spark, tangled_dir).settlement_reconciliation
    )
    assert (
        "Join" in written_plans[PAYOUTS]
        and "rangepartitioning" not in written_plans[PAYOUTS]
    )
    assert has_sorted_files(store[PAYOUTS], "settlement_id")
    assert_matches_sql(store[PAYOUTS], tangled_dir, PAYOUTS)


def invoices(numbers):
    return [{"invoice_id": f"INV-{number:04d}"} for number in numbers]


def test_with_row_number_avoids_window_and_hash_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = (
        session.range(3000).selectExpr("id", "nullif(id % 3, 0) AS kind").repartition(5)
    )
    numbered_df = with_row_number(df, ["id"], within=["kind"])
    assert not re.search("Window|Exchange hash", get_executed_plan(numbered_df))
    assert bag(numbered_df.select("id", "row_no")) == Counter(
        (row_id, row_id // 3 + 1) for row_id in range(3000)
    )
