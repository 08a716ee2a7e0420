"""Atomic multi-table commits on plain files.

Parquet has no transactions, and a job that fails while overwriting a directory leaves no readable data. Instead,
every write goes to a new directory. A small version record, written last, lists each table's directories and
the files in them that have since been rewritten::

    <root>/_versions/0000000007.json
    <root>/<table>/<unique name>/[<partition>=<value>/]part-*.parquet

Files are never overwritten or deleted, so earlier versions stay readable as an audit trail. The current version
may reference directories of any age, so only expire those that no retained version references.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tieout.errors import ConcurrentRunError
from tieout.functions.dates import month_start, within
from tieout.functions.sql import is_in
from tieout.parallel import map_concurrently
from tieout.policy import Period
from tieout.sources.files import SharedPath
from tieout.sources.scratch import PARQUET_CODEC, resolve_output_dir

# Limits write amplification: updating one row of a sorted table rewrites at most this many rows.
ROWS_PER_SORTED_FILE = 1_000_000

_MONTH_PARTITION_COLUMN = "month"

# CSV doubles embedded quotes and preserves whitespace, so that any string round-trips unchanged.
_FORMAT_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class WriteLayout(NamedTuple):
    """The sort order and partitioning of a table's files.

    Attributes:
        sorted_by: Each write is sorted by these columns, within its files and by default also across them.
        by_month_of: The date column to partition by month. :meth:`TableStore.in_period` prunes these partitions.
    """

    sorted_by: tuple[str, ...] = ()
    by_month_of: str | None = None

    def writer(self, df: DataFrame, across_files: bool = True) -> DataFrameWriter:
        """Return a writer that applies this layout to ``df``.

        With ``across_files``, rows are shuffled and adaptive query execution sizes the partitions, so the file
        count scales with the data. Otherwise each task writes its own rows, one file per month.
        """
        if self == WriteLayout():
            return df.write
        partition_columns = [_MONTH_PARTITION_COLUMN] if self.by_month_of else []
        df = df.selectExpr(
            "*",
            *(
                f"{month_start(self.by_month_of)} AS {column}"
                for column in partition_columns
            ),
        )
        if across_files:
            output_df = (
                df.orderBy(*partition_columns, *self.sorted_by)
                if self.sorted_by
                else df.hint("rebalance", _MONTH_PARTITION_COLUMN)
            )
        else:
            output_df = df.sortWithinPartitions(*partition_columns, *self.sorted_by)
        return output_df.write.partitionBy(partition_columns).option(
            "maxRecordsPerFile", ROWS_PER_SORTED_FILE
        )


def _get_parent_dir(file: str) -> str:
    return "/".join(file.split("/")[:2])


class TableStore(Mapping[str, DataFrame]):
    """A versioned snapshot of the tables under a root directory.

    Uncommitted writes are immediately visible through this instance, so a job can validate its output. Other
    readers see them only after :meth:`commit`.

    Attributes:
        version: The committed version that this instance is based on; 0 for an empty store.
        notes: Metadata committed with the tables, such as the last micro-batch that they include.
        before_commit: A pre-commit hook that can abort by raising, for example if a lease is no longer held.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.version = self._latest_version() if version is None else version
        record = (
            json.loads(self._record(self.version).read_text()) if self.version else {}
        )
        self._tables: dict[str, dict] = record.get("tables", {})
        self.notes: dict = record.get("notes", {})
        self.before_commit: Callable[[], None] | None = None

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "TableStore":
        """Open the store in ``output_dir``, or a new one in the shared checkpoint directory if it is ``None``."""
        return cls(spark, resolve_output_dir(spark, output_dir, job_name))

    def _latest_version(self) -> int:
        version_files = (self.root / "_versions").names()
        return int(version_files[-1].removesuffix(".json")) if version_files else 0

    def _record(self, version: int) -> SharedPath:
        return self.root / f"_versions/{version:010d}.json"

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._tables[name]["folders"])

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first. They may also contain files from earlier versions."""
        return [str(self.root / data_dir) for data_dir in self._tables[name]["folders"]]

    def file_count(self, name: str) -> int:
        """Return the number of active data files in a table."""
        metadata = self._tables[name]
        return sum(map(self._files_in, metadata["folders"])) - len(
            metadata.get("rewritten", [])
        )

    def _files_in(self, data_dir: str) -> int:
        return sum(
            (self.root / data_dir).count(pattern)
            for pattern in ("part-*", f"{_MONTH_PARTITION_COLUMN}=*/part-*")
        )

    def layout(self, name: str) -> WriteLayout:
        metadata = self._tables[name]
        return WriteLayout(
            tuple(metadata.get("sorted_by", ())), metadata.get("by_month_of")
        )

    def _current(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out rewritten files. Spark prunes them when it plans the scan."""
        rewritten_files = [
            "/".join(file.split("/")[-2:])
            for file in self._tables[name].get("rewritten", [])
        ]
        is_rewritten = is_in(
            "substring_index(_metadata.file_path, '/', -2)", rewritten_files
        )
        return df.filter(f"NOT {is_rewritten}") if rewritten_files else df

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        metadata = self._tables[name]
        reader = self.spark.read.schema(metadata["schema"]).format(metadata["format"])
        reader = reader.options(
            recursiveFileLookup=True, **_FORMAT_OPTIONS[metadata["format"]]
        )
        return self._current(
            name, reader.load([str(self.root / path) for path in paths])
        )

    def as_written(self, name: str) -> DataFrame:
        """Read a Parquet table with the schema inferred from its files instead of the recorded schema."""
        if not (data_dirs := self.folders(name)):
            return self[name]
        return self._current(
            name, self.spark.read.parquet(*data_dirs, recursiveFileLookup=True)
        )

    def in_period(self, name: str, period: Period) -> DataFrame:
        """Read the rows of a month-partitioned table that fall in ``period``, pruning all other partitions."""
        metadata = self._tables[name]
        reader = self.spark.read.schema(
            f"{metadata['schema']}, {_MONTH_PARTITION_COLUMN} DATE"
        )
        df = self._read(name, []).limit(0)
        partition_filter = within(
            _MONTH_PARTITION_COLUMN, Period(period.start.replace(day=1), period.end)
        )
        for data_dir in self.folders(name):
            df = df.union(
                self._current(name, reader.parquet(data_dir))
                .filter(partition_filter)
                .drop(_MONTH_PARTITION_COLUMN)
            )
        return df.filter(within(metadata["by_month_of"], period))

    def _from_root(self, name: str, files: Collection[str]) -> list[str]:
        depth = 4 if self.layout(name).by_month_of else 3
        return ["/".join(file.split("/")[-depth:]) for file in files]

    def in_files(self, name: str, files: Collection[str]) -> DataFrame:
        """The rows in some of a table's files, named as ``_metadata.file_path`` names them."""
        return self._read(name, self._from_root(name, files))

    def beyond(self, other: "TableStore", name: str) -> DataFrame | None:
        """Read a table's files that are in this version but not in ``other``. Return ``None`` if there are none."""
        metadata = self._tables[name]
        other_metadata = other._tables[name]
        common_dirs = set(metadata["folders"]) & set(other_metadata["folders"])
        rewritten_files = set(metadata.get("rewritten", []))
        paths = [
            data_dir for data_dir in metadata["folders"] if data_dir not in common_dirs
        ]
        paths += [
            file
            for file in other_metadata.get("rewritten", [])
            if _get_parent_dir(file) in common_dirs and file not in rewritten_files
        ]
        return self._read(name, paths) if paths else None

    def _write(
        self, name: str, writer: DataFrameWriter, file_format: str = "parquet"
    ) -> str:
        data_dir = f"{name}/{self.version + 1:06d}-{uuid4().hex}"
        writer.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(
            str(self.root / data_dir)
        )
        return data_dir

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        layout: WriteLayout = WriteLayout(),
        across_files: bool = True,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows. Later appends use the same ``layout``."""
        data_dir = self._write(name, layout.writer(df, across_files), file_format)
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        self._tables[name] = {
            "format": file_format,
            "schema": schema,
            "folders": [data_dir],
            **layout._asdict(),
        }
        return self[name]

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently using :meth:`replace`."""
        return map_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name], file_format),
            tables,
        )

    def append(
        self, name: str, df: DataFrame, instead_of: Collection[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a Parquet table, replacing the files in ``instead_of``, and return the written rows.

        Directories with no remaining rows are dropped from the version record to keep it small.
        """
        if name not in self:
            return self.replace(name, df)
        metadata = self._tables[name]
        new_dir = self._write(name, self.layout(name).writer(df))
        appended_df = self._read(name, [new_dir])
        replaced_files = self._from_root(name, instead_of)
        rewritten_files = metadata.get("rewritten", []) + replaced_files
        rewritten_counts = Counter(map(_get_parent_dir, rewritten_files))
        obsolete_dirs = {
            path
            for path in set(map(_get_parent_dir, replaced_files))
            if rewritten_counts[path] == self._files_in(path)
        }
        metadata["folders"] = [
            path for path in metadata["folders"] if path not in obsolete_dirs
        ] + [new_dir] * (not appended_df.isEmpty())
        metadata["rewritten"] = [
            file
            for file in rewritten_files
            if _get_parent_dir(file) not in obsolete_dirs
        ]
        return appended_df

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table as of the next version. No files are moved."""
        self._tables[new_name] = self._tables.pop(name)

    def forget(self, name: str) -> None:
        """Drop a table from the next version. Its files are retained for readers of earlier versions."""
        self._tables.pop(name, None)

    def commit(self, **notes: object) -> None:
        """Commit all pending changes as the next version."""
        if self.before_commit:
            self.before_commit()
        self.notes |= notes
        record = json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=2, sort_keys=True
        )
        try:
            self._record(self.version + 1).create(record)
        except FileExistsError as exc:
            raise ConcurrentRunError(
                f"another run has published to {self.root} in the meantime"
            ) from exc
        self.version += 1
