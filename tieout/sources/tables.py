"""Read the source tables and validate their schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import SchemaError
from tieout.parallel import map_concurrently
from tieout.session import configure
from tieout.sources.catalog import SCHEMAS, TABLES
from tieout.sources.files import SharedPath
from tieout.sources.store import TableStore

# Source tables by name. Any mapping works, such as a dict of ``spark.table(...)`` DataFrames.
Sources = Mapping[str, DataFrame]


class SourceFolder(Mapping[str, DataFrame]):
    """A directory with one ``<table>.parquet`` file or subdirectory per table.

    Tables are opened lazily with their declared schemas, so only the tables that a job reads need
    to exist.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = configure(spark)
        self.folder = SharedPath(spark, source_dir)
        self._opened: dict[str, DataFrame] = {}

    def _path(self, name: str) -> SharedPath:
        return self.folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                str(self._path(name))
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and self._path(name).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared schema."""
        return self.spark.read.parquet(str(self._path(name)))

    def stream(self, name: str, max_bytes_per_trigger: int = 64 * 1024**3) -> DataFrame:
        """Read a table's existing and new files as a stream. A backlog is split into multiple micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        path = self._path(name)
        # A file stream requires a directory or a glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            str(self.folder / f"{{{path.name}}}" if path.is_file() else path)
        )


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Open the tables in ``source_dir``: either a warehouse written by a load, or plain Parquet tables."""
    if (SharedPath(spark, source_dir) / "_versions").exists():
        return TableStore(configure(spark), source_dir)
    return SourceFolder(spark, source_dir)


def open_all_tables(spark: SparkSession, source_dir: str) -> Sources:
    """Like :func:`open_sources`, but also include tables that are not declared in the catalog."""
    tables = open_sources(spark, source_dir)
    if not isinstance(tables, SourceFolder):
        return tables
    names = (
        name.removesuffix(".parquet")
        for name in tables.folder.names()
        if name.endswith(".parquet")
    )
    return {
        name: tables[name] if name in SCHEMAS else tables.as_written(name)
        for name in names
    }


def validate_source_schemas(spark: SparkSession, sources: Sources) -> None:
    """Raise :class:`SchemaError` unless all ten tables exist and have their declared columns and types."""

    def find_schema_errors(name: str) -> list[str]:
        if name not in sources:
            return [f"{name} is missing"]
        df = (
            sources.as_written(name)
            if isinstance(sources, SourceFolder)
            else sources[name]
        )
        actual_types = {column: data_type.upper() for column, data_type in df.dtypes}
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLES[name].stored_columns.items()
            if actual_types.get(column) != expected_type
        ]

    errors = [
        error
        for table_errors in map_concurrently(spark, find_schema_errors, TABLES).values()
        for error in table_errors
    ]
    if errors:
        raise SchemaError("; ".join(errors))
