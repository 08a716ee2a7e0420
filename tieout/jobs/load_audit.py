"""Verify that loading is complete and idempotent by loading the same runs twice."""

from pyspark.sql import DataFrame

from tieout.errors import DataTestError
from tieout.functions.aggregates import whole_total
from tieout.functions.sql import literal, named_columns
from tieout.jobs.loading import current_table, load_runs
from tieout.operators.joins import union_all
from tieout.operators.merge import count_changes
from tieout.parallel import map_concurrently
from tieout.sources import deliveries
from tieout.sources.catalog import INCREMENTAL_TABLES, TABLES, Table
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources

_METRIC_COLUMNS = (
    "initial_count",
    "first_count",
    "second_count",
    "manifest_count",
    "read_count",
    "distinct_key_count",
    "batch_count",
    "missing_lineage_count",
    "changed_count",
)


def audit_reload(
    records: DataFrame, warehouse: TableStore, initial_tables: Sources
) -> DataFrame:
    """Load the runs, force a reload, and return per-table metrics from before, between and after the two loads.

    Raises:
        DataTestError: A stored row has a new batch id that does not belong to any accepted run.
    """
    before_load = {
        table.name: current_table(warehouse, initial_tables, table)
        for table in INCREMENTAL_TABLES
    }
    load_runs(records, warehouse, initial_tables)
    after_first_load = TableStore(
        warehouse.spark, str(warehouse.root), warehouse.version
    )
    load_log = load_runs(records, warehouse, force=True).filter("is_accepted")

    batch_counts = materialize(
        _count_rows_per_batch(
            initial=before_load, first=after_first_load, second=warehouse
        )
    )
    accepted_batches = load_log.selectExpr(f"{deliveries.BATCH_ID} AS _batch_id")
    if (
        orphan_batch := batch_counts.filter("initial_count = 0")
        .join(accepted_batches, "_batch_id", "left_anti")
        .first()
    ):
        raise DataTestError(
            f"{orphan_batch.table_name} holds batch {orphan_batch['_batch_id']}, which no accepted run wrote"
        )

    manifest_counts = (
        deliveries.verify_deliveries(records)
        .join(load_log, "run_id", "left_semi")
        .selectExpr(
            f"{deliveries.TABLE_NAME} AS table_name", "expected_count AS manifest_count"
        )
    )
    change_counts = map_concurrently(
        warehouse.spark,
        lambda name: _changes(TABLES[name], after_first_load, warehouse),
        before_load,
    )
    return (
        union_all(
            [
                batch_counts,
                manifest_counts,
                load_log,
                union_all(change_counts.values()),
            ],
            fill_missing=True,
        )
        .groupBy("table_name")
        .agg(
            *named_columns(
                **{metric: whole_total(metric) for metric in _METRIC_COLUMNS}
            )
        )
    )


def _count_rows_per_batch(**snapshots: Sources) -> DataFrame:
    """Count rows per table and batch id in each snapshot, and add lineage metrics for the last snapshot."""
    *_, last_snapshot = snapshots
    lineage_dfs = (
        tables[table.name].selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{literal(snapshot)} AS moment",
            "_batch_id",
            "_loaded_at",
        )
        for snapshot, tables in snapshots.items()
        for table in INCREMENTAL_TABLES
    )
    return (
        union_all(lineage_dfs)
        .groupBy("table_name", "_batch_id")
        .agg(
            *named_columns(
                **{
                    f"{snapshot}_count": f"count_if(moment = '{snapshot}')"
                    for snapshot in snapshots
                },
                missing_lineage_count=f"count_if(moment = '{last_snapshot}' AND (_batch_id IS NULL OR _loaded_at IS NULL))",
            )
        )
        .selectExpr(
            "*",
            f"IF({last_snapshot}_count > 0 AND _batch_id IS NOT NULL, 1, 0) AS batch_count",
        )
    )


def _changes(table: Table, before: TableStore, after: TableStore) -> DataFrame:
    """Count the changes to a table between two versions of the store.

    Data files are immutable, so only the keys are read from files that both versions share.
    """

    def read_unshared_files(store: TableStore, other_store: TableStore) -> DataFrame:
        df = store.beyond(other_store, table.name)
        return store[table.name].limit(0) if df is None else df

    compared_columns = [
        column
        for column in table.stored_columns
        if column not in (table.key, "_loaded_at")
    ]
    unshared_rows = read_unshared_files(before, after), read_unshared_files(
        after, before
    )
    counts = count_changes(
        before[table.name],
        after[table.name],
        table.key,
        compared_columns,
        unshared_rows,
    )
    return counts.selectExpr(f"{literal(table.name)} AS table_name", "*")
