"""Stream raw file bytes to Python tasks from any storage that Spark can read.

Spark's ``binaryFile`` source loads a whole file as one value, so this module uses the text source, which reads
incrementally. It splits each file into rows on a separator, and :func:`iter_files` restores the separators.
Hadoop's pass-through codec disables input splits and decompression, so each file reaches a single task
unmodified and in order.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def read_file_chunks(
    spark: SparkSession, path: str, suffix: str, separator: bytes, **options: object
) -> DataFrame:
    """Read the files under ``path`` that end in ``suffix`` as one row per chunk.

    Do not shuffle the rows before passing them to :func:`iter_files`. Each chunk holds the bytes from one
    ``separator`` to the next, so use the format's record delimiter. Like every Spark source, this skips empty
    files and names that start with a dot or an underscore.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same setting under the key used by the shaded Hadoop client that ships with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
        "pathGlobFilter": f"*{suffix}",
        "recursiveFileLookup": True,
        "encoding": "ISO-8859-1",
        "lineSep": separator.decode("ISO-8859-1"),
    }
    chunk_expr = f"concat(X'{separator.hex()}', CAST(value AS BINARY)) AS piece"
    lines_df = spark.read.options(**passthrough_options, **options).text(str(path))
    return lines_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_size AS size", chunk_expr
    )


def _iter_file_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Concatenate each file's consecutive chunks within a batch and yield ``(file URI, file size, bytes)``."""
    for batch in batches:
        _, offsets_buffer, data_buffer = (
            batch["piece"].cast(pa.large_binary()).buffers()
        )
        offsets = np.frombuffer(offsets_buffer, np.int64)[batch["piece"].offset :]
        start = 0
        for stop in pc.run_end_encode(batch["file"]).run_ends.to_pylist():
            content = data_buffer[offsets[start] : offsets[stop]].to_pybytes()
            yield batch["file"][start].as_py(), batch["size"][start].as_py(), content
            start = stop


def _reassemble_content(
    segments: Iterable[tuple[str, int, bytes]], size: int, separator: bytes
) -> Iterator[bytes]:
    for index, (_, _, content) in enumerate(segments):
        content = content if index else content[len(separator) :]
        size -= len(content)
        yield content
    if size - len(separator) in (0, len(BYTE_ORDER_MARK)):
        yield separator


def iter_files(
    batches: Iterable[pa.RecordBatch], separator: bytes
) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield the URI, size and content of each file in one partition of :func:`read_file_chunks`.

    Content is streamed one batch at a time. Spark strips a leading byte order mark, so the mark is counted in
    the size but missing from the content.
    """
    for (uri, size), segments in groupby(
        _iter_file_segments(batches), lambda segment: segment[:2]
    ):
        yield uri, size, _reassemble_content(segments, size, separator)
