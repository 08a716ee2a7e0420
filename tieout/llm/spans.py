"""Remove character spans from text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.llm.batches import chunked_udf, sanitize_text


def _strip_spans(text: str, spans: list[dict]) -> str:
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : span["start"]])
        offset = max(offset, span["end"])
    return "".join(segments) + text[offset:]


def remove_spans(spans: str) -> Column:
    """Remove the ``(start, end)`` code point ranges in the ``spans`` column from ``text``.

    Spans must be sorted by start. Null text stays null.
    """

    @chunked_udf("string")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_strip_spans, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return F.when(F.col("text").isNotNull(), strip_spans_udf(sanitize_text(), spans))
