"""Tests that reads and rewrites of a sorted table scale with the batch size rather than the table size."""

import json
import random
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    bag,
    collect_by_key,
    get_data_files,
    create_df,
    count_scanned_rows,
)
from tieout.operators import key_sets
from tieout.operators.key_sets import KeySet, compute_key_ranges, filter_by_keys
from tieout.policy import Period
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore

KEY_VALUE_SCHEMA = "k STRING, v BIGINT"


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr("tieout.sources.store.ROWS_PER_SORTED_FILE", 1000)


def create_sequential_df(spark, *id_ranges):
    ids_df = spark.range(max(stop for _, stop in id_ranges))
    filtered_df = ids_df.filter(
        " OR ".join(f"id >= {start} AND id < {stop}" for start, stop in id_ranges)
    )
    return filtered_df.selectExpr("format_string('INV-%010d', id) AS k", "id AS v")


def test_merge_matches_dict_semantics_and_retains_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tieout.sources.store.ROWS_PER_SORTED_FILE", 2)
    store = TableStore(spark, tmp_path / "a b%")
    snapshots = [{"old-00000": 1}]
    rng = random.Random(1)
    table = SortedTable(store, "t", ["k"])
    keys = [None, "", "a-00001", "a-00002", "it's ${x}\\\n", "😀"]
    table.replace(create_df(spark, snapshots[0].items(), KEY_VALUE_SCHEMA))
    for _ in range(6):
        store.commit()
        changes = {key: rng.randrange(3) for key in rng.sample(keys, 3)}
        table.merge(
            create_df(spark, changes.items(), KEY_VALUE_SCHEMA), remove_if="v = 0"
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )
    store.commit()
    for version, expected in enumerate(snapshots, 1):
        assert bag(TableStore(spark, str(store.root), version)["t"]) == Counter(
            expected.items()
        )


@pytest.mark.parametrize(
    "key",
    [
        "md5(STRING(id))",
        "STRING(id * id)",
        "id * id - 900",
        "DATE'2020-01-01' + INT(id)",
    ],
)
@pytest.mark.parametrize("n_keys", [70, 3000])
def test_key_ranges_are_capped_and_cover_unsampled_keys(
    spark, monkeypatch, key, n_keys
):
    monkeypatch.setattr(key_sets, "_SAMPLE_KEYS", 100)
    keys_df = spark.range(n_keys).selectExpr(f"IF(id = 5, NULL, {key}) AS k")
    ranges = compute_key_ranges(keys_df)
    assert len(ranges.spans) == key_sets.MAX_RANGES
    assert keys_df.filter(ranges.admit("k")).count() == n_keys


def test_key_filters_handle_invalid_utf8_and_empty_key_sets(spark):
    df = spark.sql(
        "SELECT STRING(k) AS k, v FROM VALUES (X'61FF', 1), (X'61FE', 2), (X'61', 3), (NULL, 4) t(k, v)"
    )
    assert bag(KeySet(df.filter("v = 1").select("k")).among(df, "k").select("v")) == {
        (1,): 1
    }
    assert compute_key_ranges(df.limit(0)).admit("k") == "(false)"
    matched_df = filter_by_keys(
        df, k=KeySet(df.filter("v > 2").select("k")), v=KeySet(spark.range(2, 4))
    )
    assert bag(matched_df.select("v")) == {(2,): 1, (3,): 1, (4,): 1}


def test_lookup_and_merge_touch_only_files_containing_batch_keys(
    spark, tmp_path, small_files
):
    store = TableStore(spark, tmp_path)
    table = SortedTable(store, "t", ["k"])
    files_before = get_data_files(
        table.replace(create_sequential_df(spark, (0, 40_000)).repartition(7))
    )
    batch_df = create_sequential_df(
        spark, (17, 18), (20_500, 20_501), (39_990, 46_000)
    ).selectExpr("k", "-v AS v")
    assert count_scanned_rows(table.near(batch_df)) <= 3000

    table.merge(batch_df)
    assert len(files_before - get_data_files(store["t"])) == 3
    counts = (
        store["t"]
        .selectExpr("count(*)", "count(DISTINCT k)", "count_if(v < 0)")
        .first()
    )
    assert counts == (46_000, 46_000, 6012)


def test_merge_moves_row_between_month_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    schema = "k STRING, day DATE"
    table = SortedTable(store, "t", ["k"], by_month_of="day")
    january = date(2026, 1, 9)
    february = date(2026, 2, 9)
    table.replace(
        create_df(
            spark,
            [("a", january), ("b", january), ("c", february), ("d", None)],
            schema,
        )
    )
    table.merge(create_df(spark, [("a", february)], schema))
    assert collect_by_key(store["t"], "k", "day") == {
        "a": february,
        "b": january,
        "c": february,
        "d": None,
    }
    assert collect_by_key(
        store.in_period("t", Period(january, january)), "k", "day"
    ) == {"b": january}
