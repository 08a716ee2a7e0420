"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from tieout import Books
from tieout.operators.joins import asof_join, broadcast_if_small, lookup_join
from tieout.queries import exceptions, expected, insights, quality
from tieout.sources.scratch import materialize


@pytest.fixture
def large_cluster(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        exceptions.policy_sensitivity,
        expected.correcting_journals,
        insights.bank_match_suggestions,
        insights.invoice_to_cash_trace,
        insights.unsettled_backlog_history,
        quality.orphan_records,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    large_cluster, sample_dir, query
):
    plan = get_executed_plan(query(large_cluster, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_exception_queue_scans_ledger_once(large_cluster, sample_dir):
    plan = get_final_plan(
        Books.open(large_cluster, sample_dir).reconciliation_exceptions
    )
    assert len(re.findall(r"FileScan parquet \[journal_entry_id", plan)) == 1


def test_finance_daily_and_exception_queue_scan_events_at_most_four_times(
    large_cluster, sample_dir, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    large_cluster.conf.set("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr("tieout.plans.books.materialize", capture_plan)
    plans.append(get_executed_plan(Books.open(large_cluster, sample_dir).finance_daily))
    assert 0 < "".join(plans).count("financial_events.parquet") <= 4
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", "".join(plans)
    )


def test_fx_conversion_does_not_shuffle_events(large_cluster, sample_dir):
    plan = get_executed_plan(Books.open(large_cluster, sample_dir).events_with_fx)
    plan_above_events_scan = plan[: plan.index("FileScan parquet [financial_event_id")]
    assert "Exchange" not in plan_above_events_scan


def test_asof_join_without_broadcast_spreads_hot_key_across_partitions(
    large_cluster, monkeypatch
):
    monkeypatch.setattr("tieout.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = large_cluster.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id",
        "IF(id < 0, 'cold', 'hot') AS k",
        "DATE'2026-01-01' + INT(id % 400) AS day",
    )
    series_df = skewed_df.where("id < 400 AND id % 30 = 0").selectExpr(
        "k", "day AS seen"
    )
    joined_df = asof_join(skewed_df, series_df, "k", "day", "seen").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_counts = (
        joined_df.toArrow()
        .group_by("task")
        .aggregate([("seen", "count")])["seen_count"]
        .to_pylist()
    )
    assert sum(partition_counts) == 60_000 and max(partition_counts) < 15_000


def test_control_prunes_columns_and_pushes_down_date_filter(large_cluster, sample_dir):
    plan = get_executed_plan(
        exceptions.control_settlement_totals(large_cluster, sample_dir)
    )
    assert "LessThanOrEqual(settlement_date,2026-01-31)" in plan
    assert not re.search("financial_event_id|bank_reference|_batch_id", plan)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_lookup_join_on_aggregate_splits_skewed_partition(
    large_cluster, sample_dir, hot_key
):
    Books.open(large_cluster, sample_dir)
    ids_df = large_cluster.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        f"IF(id % 3 = 0, {hot_key}, CAST(id AS STRING)) AS k",
        "md5(CAST(id AS STRING)) AS load",
    )
    counts_df = ids_df.selectExpr("CAST(id AS STRING) AS k").groupBy("k").count()
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_df, counts_df, "k").selectExpr("max(load)", "sum(count)")
    )


def test_only_small_tables_are_broadcast(large_cluster):
    df = large_cluster.range(10)
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_small(large_cluster.range(1000)), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(large_cluster.range(10**8)), "id")
    )
