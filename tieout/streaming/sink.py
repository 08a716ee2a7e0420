"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.sources.scratch import short_lived_scratch
from tieout.sources.sorted_table import compact_tables
from tieout.sources.store import TableStore

ApplyBatch = Callable[[DataFrame, TableStore], None]

# Every micro-batch adds small files. Compact periodically so they do not accumulate in a long-running stream.
BATCHES_PER_COMPACTION = 100


def write_stream_to_store(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> TableStore:
    """Call ``apply_batch`` on each micro-batch, commit its writes, and return the store when the query terminates.

    The batch ID is committed together with the batch's writes. Spark replays the last batch after a restart,
    and replaying an already committed batch writes nothing.

    Args:
        trigger_interval: How often to poll for new files, e.g. ``"5 minutes"``. By default the query
            stops after processing all available data, and the next call resumes from the checkpoint.
    """
    store = TableStore(stream_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch_no", -1):
            with short_lived_scratch(store.spark):
                apply_batch(batch_df, store)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                compact_tables(store)
            store.commit(last_batch_no=batch_id)
        else:
            # A stateful query saves its state only when the batch is consumed, so write replays to the noop sink.
            batch_df.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "last_batch_no" not in store.notes:
        # No input files have arrived yet. Apply an empty batch so readers still get tables with the correct schema.
        apply_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), store)
        store.commit(last_batch_no=-1)
    return store
