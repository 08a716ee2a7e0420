"""Materialize intermediate tables in the shared checkpoint directory and release their disk space early."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.scratch import new_scratch_path, short_lived_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session with writes in progress to (number of active writes, original config value).
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The config is session-wide, so only the last active write restores it."""
    with _active_writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writes[spark] = n_writes + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            if n_writes := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = n_writes, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, clean up its shuffle files, and read it back. The result survives executor loss."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession)
        with short_lived_scratch(df.sparkSession):
            return materialize(operator(df, *args, **kwargs), path)

    return wrapper
