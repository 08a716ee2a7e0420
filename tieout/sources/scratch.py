"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import TieoutError
from tieout.sources.files import SharedPath

log = logging.getLogger(__name__)

# The data is mostly IDs with common prefixes, which zstd compresses far better than the default codec.
PARQUET_CODEC = "zstd"

_scoped_scratch_dir: ContextVar[SharedPath | None] = ContextVar(
    "short_lived_area", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, if every executor reaches that."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith(("file:", "/")) and not re.fullmatch(
        r"local(\[.*])?", sc.master
    ):
        raise TieoutError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/tieout-checkpoints"


@cache
def _get_scratch_dir(spark: SparkSession, folder: str) -> SharedPath:
    return SharedPath(spark, folder).folder_until_exit("tieout-scratch")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Materialize this thread's intermediate results in a directory that is deleted when the context exits."""
    with SharedPath(spark, get_shared_dir(spark)).temporary_folder(
        "tieout-scratch"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    scratch_dir = _scoped_scratch_dir.get() or _get_scratch_dir(
        spark, get_shared_dir(spark)
    )
    return str(scratch_dir / uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. The result is valid until the
    application or the enclosing :func:`short_lived_scratch` context exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir is not None:
        return str(output_dir)
    default_dir = f"{get_shared_dir(spark)}/tieout-{job_name}-{uuid4().hex}"
    log.info("no output folder given; %s writes to %s", job_name, default_dir)
    return default_dir
