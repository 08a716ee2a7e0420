"""Tables stored as key-sorted files, so that the cost of an update scales with the batch size.

New keys are appended as new files regardless of their values, with no rewrite. Updating or deleting a key rewrites
only the file that contains it. Lookups read only the relevant key ranges (:mod:`tieout.operators.key_sets`); in
the worst case, with many keys scattered across the whole table, they scan the entire key column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tieout.operators.key_sets import KeySet, compute_key_ranges
from tieout.parallel import map_concurrently
from tieout.sources.scratch import materialize
from tieout.sources.store import WriteLayout, TableStore

SMALL_FILE_ROWS = 100_000

_FILE_PATH_EXPR = "_metadata.file_path AS _file"


class SortedTable:
    """A Parquet table in a store, with lookups on the first ``key`` column. Null is a valid key value.

    The full key should be unique, so that sorting can spread a skewed first-column value across many files.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: Sequence[str],
        by_month_of: str | None = None,
    ):
        self.store = store
        self.name = name
        self.key = key
        self._layout = WriteLayout(tuple(key), by_month_of)

    def exists(self) -> bool:
        return self.name in self.store

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the key ranges covering the first column of ``keys_df``. May include other keys."""
        return self.store[self.name].filter(
            compute_key_ranges(keys_df).admit(self.key[0])
        )

    def replace(self, df: DataFrame, across_files: bool = True) -> DataFrame:
        """Overwrite the table with ``df``.

        With ``across_files``, a global sort evaluates ``df`` twice (first for sampling) and shuffles it. Otherwise
        its partitioning is preserved: lookups still skip pages within each sorted file, but adjacent keys may be
        spread across many files.
        """
        return self.store.replace(
            self.name, df, layout=self._layout, across_files=across_files
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without reading existing data, and return the written rows."""
        return self.store.append(self.name, df) if self.exists() else self.replace(df)

    def exchange(self, key_set: KeySet, df: DataFrame) -> None:
        """Delete all rows whose key prefix is in ``key_set`` and insert ``df``."""
        columns = self.key[: len(key_set.keys.columns)]
        files = []
        if self.exists():
            files = self._files(
                key_set.among(
                    self.store[self.name].selectExpr(*columns, _FILE_PATH_EXPR),
                    *columns,
                )
            )
        if files:
            unchanged_df = key_set.apart_from(
                self.store.in_files(self.name, files), *columns
            )
            self.store.append(self.name, unchanged_df.unionByName(df), instead_of=files)
        elif not (self.exists() and df.isEmpty()):
            self.append(df)

    def merge(self, df: DataFrame, remove_if: str = "false") -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove_if`` delete their key instead."""
        upsert_condition = f"NOT ({remove_if})"
        if self.exists():
            df = materialize(df)
            self.exchange(KeySet(df.select(*self.key)), df.filter(upsert_condition))
        else:
            self.replace(materialize(df.filter(upsert_condition)))

    def compact(self, small_file_rows: int = SMALL_FILE_ROWS) -> None:
        """Compact small files from incremental writes into larger sorted files. Other files are not rewritten."""
        row_counts_df = (
            self.store[self.name].selectExpr(_FILE_PATH_EXPR).groupBy("_file").count()
        )
        if (
            len(
                small_files := self._files(
                    row_counts_df.filter(f"count < {small_file_rows}")
                )
            )
            > 1
        ):
            self.store.append(
                self.name,
                self.store.in_files(self.name, small_files),
                instead_of=small_files,
            )

    @staticmethod
    def _files(df: DataFrame) -> list[str]:
        """Collect the distinct file paths. This is safe because the driver already holds them to plan a scan."""
        return [file for (file,) in df.select("_file").distinct().collect()]


def compact_tables(
    store: TableStore, small_file_rows: int = SMALL_FILE_ROWS
) -> list[tuple[str, int, int]]:
    """Compact every sorted table in a store, and return each table's name and file counts before and after."""

    def compact_table(name: str) -> tuple[str, int, int]:
        file_count_before = store.file_count(name)
        SortedTable(store, name, *store.layout(name)).compact(small_file_rows)
        return name, file_count_before, store.file_count(name)

    table_names = [name for name in store if store.layout(name).sorted_by]
    return list(map_concurrently(store.spark, compact_table, table_names).values())
