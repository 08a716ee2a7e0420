"""Ingest records into a single table as its files arrive, without waiting for complete runs."""

from pyspark.sql import DataFrame

from tieout.functions.sql import literal, named_columns
from tieout.operators import merge
from tieout.operators.joins import broadcast_if_small, join_summary
from tieout.sources import deliveries
from tieout.sources.catalog import LoadMode, Table
from tieout.sources.scratch import materialize
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore
from tieout.streaming.sink import write_stream_to_store


def ingest(
    records_df: DataFrame,
    table: Table,
    base_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Merge a stream of delivery records into a table, writing malformed records to ``quarantine``.

    For an upsert table, the output is a copy of ``base_df`` with the updates applied. For an append table, it
    contains only rows whose keys are not in ``base_df``. Key conflicts are resolved by each row's ``_origin``
    (run ID and record number), so a late-arriving older run never overwrites a newer upsert.

    Only the first micro-batch reads ``base_df``. Later ones read only the ranges that cover their own keys.
    """
    is_upsert = table.load_mode is LoadMode.UPSERT
    origin_columns = list(deliveries.RECORD_ORDER)

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        target_table = SortedTable(store, table.name, [table.key])
        base_keys_table = SortedTable(store, "stored_keys", [table.key])
        if is_upsert and not target_table.exists():
            null_origin_expr = (
                "CAST(NULL AS STRUCT<run_id: STRING, record_no: BIGINT>) AS _origin"
            )
            target_table.replace(base_df.selectExpr("*", null_origin_expr))
        elif not is_upsert and not base_keys_table.exists():
            base_keys_table.replace(base_df.select(table.key))
        rejected_df = store.append(
            "quarantine", deliveries.find_rejects(batch_df, [table])
        )
        valid_df = batch_df.join(
            broadcast_if_small(rejected_df.select(*origin_columns)),
            origin_columns,
            "left_anti",
        )
        parsed_df = deliveries.typed_rows(valid_df, table).select(
            *table.columns,
            *named_columns(
                _loaded_at="now()",
                _batch_id=deliveries.BATCH_ID,
                _origin=f"struct({', '.join(origin_columns)})",
            ),
        )
        updates_df = materialize(
            merge.deduplicate_by_key(
                parsed_df, [table.key], ["_origin"], last=is_upsert
            )
        )
        existing_df = (
            merge.prefilter_by_keys(
                target_table.near(updates_df), updates_df, table.key
            )
            if target_table.exists()
            else None
        )
        if not is_upsert:
            updates_df = merge.unseen(
                updates_df, base_keys_table.near(updates_df), table.key
            )
        if existing_df is not None:
            updates_df = (
                join_summary(
                    updates_df,
                    existing_df.selectExpr(table.key, "_origin AS _held"),
                    table.key,
                )
                .filter(f"_held IS NULL OR _origin {'>' if is_upsert else '<'} _held")
                .drop("_held")
            )
        target_table.merge(updates_df)

    table_records_df = records_df.filter(f"file_path = {literal(table.file_path)}")
    return write_stream_to_store(
        table_records_df, output_dir, process_batch, trigger_interval
    )[table.name].drop("_origin")
