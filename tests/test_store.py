import re
import time
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import bag
from tieout.errors import ConcurrentRunError, TieoutError
from tieout.jobs.lease import exclusive_use
from tieout.policy import Period
from tieout.sources.files import SharedPath
from tieout.sources.scratch import materialize, get_shared_dir
from tieout.sources.store import WriteLayout, TableStore


def test_writes_are_invisible_until_committed_and_old_versions_are_retained(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace_all({"a": spark.range(1), "b": spark.range(2)})
    assert not TableStore(spark, tmp_path)
    store.commit(reason="first")
    store.replace("a", spark.range(3))
    store.append("b", spark.range(3))
    assert TableStore(spark, tmp_path)["a"].count() == 1
    store.commit()

    latest_store = TableStore(spark, tmp_path)
    assert {name: df.count() for name, df in latest_store.items()} == {"a": 3, "b": 5}
    assert latest_store.notes == {"reason": "first"}
    assert TableStore(spark, tmp_path, version=1)["b"].count() == 2


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_store = TableStore(spark, tmp_path)
    second_store = TableStore(spark, tmp_path)
    first_store.commit()
    with pytest.raises(ConcurrentRunError):
        second_store.commit()


def test_month_partitioned_table_round_trips_and_prunes_partitions(spark, tmp_path):
    df = (
        spark.range(0, 70)
        .selectExpr("DATE'2026-01-01' + CAST(nullif(id, 0) AS INT) AS day")
        .repartition(5)
    )
    store = TableStore(spark, tmp_path)
    stored_df = store.replace("t", df, layout=WriteLayout(by_month_of="day"))
    assert bag(stored_df) == bag(df)
    assert len(stored_df.inputFiles()) == 4

    period_df = store.in_period("t", Period(date(2026, 2, 27), date(2026, 3, 1)))
    assert [day.day for (day,) in sorted(bag(period_df))] == [27, 28, 1]
    plan = period_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ >= 2026-02-01", plan)


def test_lease_is_exclusive_renewed_and_released(spark, tmp_path):
    directory = SharedPath(spark, tmp_path)
    with exclusive_use(directory, lease_seconds=3):
        time.sleep(3.2)
        with pytest.raises(ConcurrentRunError), exclusive_use(directory):
            pass
    with exclusive_use(directory):
        pass


def test_failed_renewal_invalidates_lease(spark, tmp_path, monkeypatch):
    with exclusive_use(SharedPath(spark, tmp_path), lease_seconds=3) as check_lease:
        check_lease()
        monkeypatch.setattr(SharedPath, "create", lambda path, text: 1 / 0)
        time.sleep(2)
        with pytest.raises(ConcurrentRunError) as exc_info:
            check_lease()
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)


def test_expired_lease_of_killed_run_can_be_acquired(spark, tmp_path):
    directory = SharedPath(spark, tmp_path)
    (directory / "_leases/0000000001").create(str(time.time() - 1))
    with exclusive_use(directory):
        pass


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert bag(materialized_df) == bag(spark.range(3))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_dir_falls_back_to_warehouse_only_if_executors_can_access_it():
    def make_fake_session(master, warehouse_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:/warehouse"))
        == "hdfs:/warehouse/tieout-checkpoints"
    )
    assert (
        get_shared_dir(make_fake_session("local[2]", "file:/warehouse"))
        == "file:/warehouse/tieout-checkpoints"
    )
    with pytest.raises(TieoutError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", "file:/warehouse"))
