"""Python workers run outside the executor heap and are reused, so their memory footprint must stay small."""

from fractions import Fraction

import pyarrow as pa

from tieout.llm import batches
from tieout.llm.shingles import ShingleConfig, estimate_frequency_levels


def test_shingle_counters_are_emitted_in_bounded_batches(spark, monkeypatch):
    text = " ".join(map(str, range(5000)))
    texts_df = spark.createDataFrame(pa.table({"text": [text]}))
    captured_funcs = []
    original_map_in_arrow = type(texts_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(texts_df), "mapInArrow", spy_map_in_arrow)
    estimate_frequency_levels(texts_df, ShingleConfig(3, Fraction(9, 10)))
    output_batches = list(captured_funcs[0](iter([pa.record_batch({"text": [text]})])))
    assert max(batch.nbytes for batch in output_batches) <= batches.CHUNK_BYTES
    assert (
        sum(batch["vector"].flatten().to_numpy().sum() for batch in output_batches)
        == 4998
    )


def test_memory_is_released_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "_release_memory", lambda: events.append("released"))
    for batch in batches.releases_memory(lambda batch_iter: batch_iter)(
        iter(["first", "last"])
    ):
        events.append(batch)
    assert events == ["first", "last", "released"]
