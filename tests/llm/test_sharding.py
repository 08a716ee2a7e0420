import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.sharding import assign_shards, shard_documents, write_shards


def min_max_partition_size(sizes, n_parts):
    """Return the minimum size of the largest part over all contiguous partitions, using dynamic programming."""
    prefix_sums = best = np.cumsum([0, *sizes])
    for _ in range(n_parts - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_optimal(assignments, texts, n_shards):
    """Assert consecutive slots, co-located duplicates and a minimal largest shard, then return bytes per shard."""
    assignments = sorted(assignments, key=lambda row: (row["shard"], row["slot"]))
    shard_sizes = Counter()
    for shard, rows in groupby(assignments, key=lambda row: row["shard"]):
        for slot, row in enumerate(rows):
            assert (
                row["slot"] == slot
                and row["size"] == len((texts[row["doc_id"]] or "").encode()) + 1
            )
            shard_sizes[shard] += row["size"]
    groups = [
        list(rows)
        for _, rows in groupby(
            assignments, key=lambda row: (row["shard"], texts[row["doc_id"]] or "")
        )
    ]
    assert len(assignments) == len(texts) and len(groups) == len(
        {text or "" for text in texts}
    )
    assert set(shard_sizes) <= set(range(n_shards))
    assert max(shard_sizes.values()) == min_max_partition_size(
        [sum(row["size"] for row in rows) for rows in groups], n_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("n_copies", "n_shards"), [(2, 16), (2, 3), (1500, 16)])
def test_minimizes_largest_shard_and_leaves_no_shard_empty(spark, n_copies, n_shards):
    rng = random.Random(n_shards)
    texts = [f"{i}{'é' * int(rng.lognormvariate(3, 1))}" for i in range(3000)] + [
        "copy" * 20
    ] * n_copies
    shard_sizes = assert_optimal(
        collect_dicts(assign_shards(create_texts_df(spark, texts), n_shards)),
        texts,
        n_shards,
    )
    assert len(shard_sizes) == n_shards


def test_sharding_is_optimal_with_skewed_group_sizes(spark, monkeypatch):
    monkeypatch.setattr("tieout.llm.sharding._CELLS_PER_REFINEMENT", 1)
    texts = [*map(str, range(300)), "x" * 3_000_000]
    assert_optimal(
        collect_dicts(assign_shards(create_texts_df(spark, texts), 4)), texts, 4
    )


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 3_000_000),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (4, "same id"),
    ]
    sharded = shard_documents(
        with_conflicting_columns(
            create_df(spark, rows, TEXTS_SCHEMA), "shard", "digest", "_key", "placed"
        ),
        9,
    )
    assert bag(
        sharded.filter("digest = 'clash' AND _key = 'clash'").select("doc_id", "text")
    ) == Counter(rows)
    assert sharded.filter("text = 'twice'").select("shard").distinct().count() == 1

    write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_handles_empty_input_and_single_shard(spark):
    assert assign_shards(create_df(spark, [], TEXTS_SCHEMA), 4).count() == 0
    assert bag(
        assign_shards(create_texts_df(spark, "ab"), 1).select("shard", "slot")
    ) == {(0, 0): 1, (0, 1): 1}


def test_sample_documents_are_sharded_with_correct_checksums(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_sample_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assignments = collect_dicts(queries.sharding(spark, sample_dir))
    assert len(assert_optimal(assignments, texts, 16)) == 16
    assert all(
        row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
        for row in assignments
    )
