"""Run numpy and Arrow code over columns, in pieces of bounded size."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(column: str = "text") -> Column:
    """A text column as the operators read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts. A run ends with the text that takes it to ``CHUNK_BYTES``."""
    before = np.concatenate(
        ([0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
    )
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(before, before[start] + CHUNK_BYTES)),
            start + CHUNK_ROWS,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def _release_memory() -> None:
    """Give back what Arrow and numpy have freed. Spark reuses its Python workers, which would stay at their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releases_memory(work: BatchTransform) -> BatchTransform:
    """Make a function for ``mapInArrow`` give its working memory back when its partition ends."""

    @wraps(work)
    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _release_memory()

    return over_partition


def chunked_udf(returns: str) -> Callable:
    """Make a column function of ``work(texts, *other_columns)``, which maps one chunk to one Arrow array."""

    def decorate(work: Callable[..., pa.Array]) -> Callable[..., Column]:
        def over_batch(*columns: pa.Array) -> pa.Array:
            results = [
                work(*(column[part] for column in columns))
                for part in iter_chunks(columns[0])
            ]
            _release_memory()
            return pa.concat_arrays(results)

        over_batch.__name__ = work.__name__
        # The mark keeps the optimizer from running the work once for a filter and again for the result.
        return F.arrow_udf(over_batch, returns).asNondeterministic()

    return decorate


def to_struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, owners: np.ndarray, n_lists: int) -> pa.ListArray:
    """Deal ``values`` into lists; ``owners`` ascends and names the list of each value."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32), values
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns that have their names."""
    holder = unique_column_name(rows, "_result")
    rows = rows.withColumn(holder, result)
    return (
        rows.drop(*rows.schema[holder].dataType.names)
        .select("*", f"{holder}.*")
        .drop(holder)
    )


def sum_vectors(
    parts: DataFrame,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
    element: str = "long",
) -> dict[int, np.ndarray]:
    """Add up ``(key, vector)`` rows by key and fetch the sums. The caller bounds the number of keys.

    ``finish`` turns each sum into values of the SQL type ``element`` before it leaves its executor.
    """

    @releases_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, vector in zip(batch["key"].to_pylist(), batch["vector"]):
                sums[key] = sums.get(key, 0) + vector.values.to_numpy()
        for key, vector in sums.items():
            yield pa.record_batch({"key": [key], "vector": [finish(vector)]})

    totals = (
        parts.repartition("key")
        .mapInArrow(add, f"key long, vector array<{element}>")
        .toArrow()
    )
    return {
        key: vector.values.to_numpy()
        for key, vector in zip(totals["key"].to_pylist(), totals["vector"])
    }
