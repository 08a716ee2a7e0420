"""Remove duplicate lines and passages from a corpus, keeping the first occurrence of each.

Each text is split into units, which are normalised (ignoring case and whitespace) and hashed. Occurrences are
grouped by digest across the corpus, and all but the first in rank order are removed. Removed spans are reported
as offsets into the original text.

Lines are units, but a passage pasted into the middle of a line changes that line's digest, so every passage-length
sliding window is also a unit. To avoid one row per word, adjacent windows are merged into one span if they share
an *anchor*: their minimizer, or lowest-hash word n-gram (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Equal windows have equal anchors, so individual windows are compared only when spans with the same anchor differ.

The first occurrence is computed by aggregation, which tolerates skew from units that appear in many texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import iter_chunks, unique_column_name, sanitize_text
from tieout.llm.scratch import materialize
from tieout.llm.spans import remove_spans
from tieout.llm.words import (
    NOT_SPACE,
    TokenizedTexts,
    positions_within_runs,
    hash_spans,
)
from tieout.operators.joins import broadcast_if_small, union_all

# Spans in a chunk of texts, as parallel arrays: first word index, stop word index (exclusive) and anchor hash.
HashedSpans = tuple[np.ndarray, np.ndarray, np.ndarray]

_DIGEST_COLUMNS = ("anchor", "wording")
_LOCATION_STRUCT = "struct(document, start, end)"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Length thresholds for line and passage deduplication.

    Lines with at least ``line_words`` words are deduplicated, which by default is every non-blank line. Any other
    word is removed if and only if it is part of ``passage_words`` consecutive words that occurred earlier.
    ``run_words`` is the anchor n-gram length; it affects performance but not the result.
    """

    line_words: int = 1
    passage_words: int = 50
    run_words: int = 24

    def __post_init__(self):
        if self.line_words < 1 or not 1 <= self.run_words <= self.passage_words:
            raise ValueError(
                "units need a word at least, and a run must fit into a passage"
            )


def _line_spans(
    words: TokenizedTexts, hashes: np.ndarray, units: SubstringDedupConfig
) -> HashedSpans:
    first = words.openers(np.flatnonzero(words.data == ord("\n")))
    stop = first + np.diff(first, append=len(words.starts))
    is_eligible = stop - first >= units.line_words
    return (
        first[is_eligible],
        stop[is_eligible],
        hash_spans(hashes, first[is_eligible], stop[is_eligible], 1),
    )


def _window_starts(words: TokenizedTexts, units: SubstringDedupConfig) -> np.ndarray:
    window_counts = np.maximum(words.counts - units.passage_words + 1, 0)
    return np.repeat(words.first[:-1], window_counts) + positions_within_runs(
        window_counts
    )


def _window_spans(
    words: TokenizedTexts, hashes: np.ndarray, units: SubstringDedupConfig
) -> HashedSpans:
    first = _window_starts(words, units)
    return (
        first,
        first + units.passage_words,
        hash_spans(hashes, first, first + units.passage_words, 1),
    )


def _minimizer_spans(
    words: TokenizedTexts, hashes: np.ndarray, units: SubstringDedupConfig
) -> HashedSpans:
    """Merge adjacent windows that share a minimizer (the lowest-hash n-gram, leftmost on ties)."""
    starts = np.arange(max(len(hashes) - units.run_words + 1, 0))
    ngram_hashes = hash_spans(hashes, starts, starts + units.run_words)
    minima = ngram_hashes >> 32 << 32 | starts.view(np.uint64)
    width = 1
    ngrams_per_window = units.passage_words - units.run_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    first = _window_starts(words, units)
    minimizer_idx = (minima[first] & 0xFFFFFFFF).view(np.int64)
    is_start = np.diff(minimizer_idx, prepend=-1) != 0
    is_end = np.diff(minimizer_idx, append=-1) != 0
    return (
        first[is_start],
        first[is_end] + units.passage_words,
        ngram_hashes[minimizer_idx[is_start]],
    )


def _extract_occurrences(
    texts: DataFrame,
    units: SubstringDedupConfig,
    *extractors: Callable[
        [TokenizedTexts, np.ndarray, SubstringDedupConfig], HashedSpans
    ],
) -> DataFrame:
    """Return one row per unit in each text, where the text starts at ``offset`` within its ``document``.

    A unit's digest consists of its ``anchor`` and its full content hash, ``wording``.
    """

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            words = TokenizedTexts(pc.utf8_lower(chunk["text"]), NOT_SPACE)
            hashes = words.hashes()
            first, stop, anchor = map(
                np.concatenate,
                zip(*(extract(words, hashes, units) for extract in extractors)),
            )
            digest = {
                "anchor": anchor.view(np.int64),
                "wording": hash_spans(hashes, first, stop, 2).view(np.int64),
            }
            start, end = (
                words.spans(first, stop)
                + chunk["offset"].to_numpy()[words.owners[first]]
            )
            location = {
                "document": chunk["document"].take(words.owners[first]),
                "start": start,
                "end": end,
            }
            yield pa.record_batch(
                {
                    **digest,
                    "is_passage": stop - first >= units.passage_words,
                    **location,
                }
            )

    location_schema = f"document {texts.schema['document'].dataType.simpleString()}, start int, end int"
    return texts.mapInArrow(
        extract_units,
        f"anchor long, wording long, is_passage boolean, {location_schema}",
    )


def _find_repeated_occurrences(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Return occurrences with duplicate keys, adding each key's ``first`` location and whether its content varies."""
    aggregations = named_columns(
        n="count(*)",
        first=f"min({_LOCATION_STRUCT})",
        is_mixed="min(wording) != max(wording)",
    )
    duplicate_keys = materialize(
        occurrences.groupBy(*key_cols).agg(*aggregations).filter("n > 1").drop("n")
    )
    return occurrences.join(duplicate_keys, list(key_cols))


def _extract_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``text`` and ``offset`` of each span (``document``, ``start``, ``end``)."""

    def extract_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            full_texts, doc_indices = chunk["text"].to_pylist(), pc.list_parent_indices(
                chunk["spans"]
            )
            starts, ends = chunk["spans"].flatten().flatten()
            bounds = zip(doc_indices.to_pylist(), starts.to_pylist(), ends.to_pylist())
            substrings = {
                "offset": starts,
                "text": [
                    full_texts[doc_idx][start:end] for doc_idx, start, end in bounds
                ],
            }
            yield pa.record_batch(
                {"document": chunk["document"].take(doc_indices), **substrings}
            )

    spans_by_doc = materialize(
        spans.groupBy("document").agg(
            *named_columns(spans="collect_list(struct(start, end))")
        )
    )
    doc_key_type = texts.schema["document"].dataType.simpleString()
    texts_with_spans = texts.join(broadcast_if_small(spans_by_doc), "document")
    return texts_with_spans.mapInArrow(
        extract_substrings, f"document {doc_key_type}, offset int, text string"
    )


def _find_duplicate_spans(texts: DataFrame, units: SubstringDedupConfig) -> DataFrame:
    """Return spans that together cover all but the first occurrence of each line and window.

    A window's first occurrence lies within the first occurrence of a minimizer span, so only those are expanded.
    """
    anchor_matches = materialize(
        _find_repeated_occurrences(
            _extract_occurrences(texts, units, _line_spans, _minimizer_spans), "anchor"
        )
    )
    mixed = anchor_matches.filter("is_mixed").drop("first", "is_mixed")
    variants = (
        mixed.groupBy(*_DIGEST_COLUMNS)
        .agg(*named_columns(first=f"min({_LOCATION_STRUCT})"))
        .select("first.*")
    )
    windows = materialize(
        _extract_occurrences(_extract_span_text(texts, variants), units, _window_spans)
    )
    return (
        union_all(
            [
                anchor_matches.filter("NOT is_mixed"),
                _find_repeated_occurrences(mixed, *_DIGEST_COLUMNS),
                _find_repeated_occurrences(windows, *_DIGEST_COLUMNS),
            ]
        )
        .filter(f"{_LOCATION_STRUCT} != first")
        .selectExpr(
            "document",
            "start",
            "end",
            "is_passage",
            "first.document.doc_id AS first_doc_id",
        )
    )


def _repeats(texts: DataFrame, units: SubstringDedupConfig) -> DataFrame:
    """Return the duplicate ``spans`` of each ``document`` that has any, merging overlaps."""
    window_spec = (
        "PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    aggregations = named_columns(
        start="min(start)",
        end="max(end)",
        is_passage="max(is_passage)",
        first_doc_id="min(first_doc_id)",
    )
    return (
        _find_duplicate_spans(texts, units)
        .selectExpr(
            "*",
            f"coalesce(start > max(end) OVER ({window_spec} AND 1 PRECEDING), true) AS opens",
        )
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_spec} AND CURRENT ROW) AS span"
        )
        .groupBy("document", "span")
        .agg(*aggregations)
        .groupBy("document")
        .agg(
            *named_columns(
                spans="sort_array(collect_list(struct(start, end, is_passage, first_doc_id)))"
            )
        )
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    units: SubstringDedupConfig = SubstringDedupConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Remove lines and passages from ``text`` that already occurred in the same or an earlier document.

    Documents are ordered by the ``rank`` column, if given, then by ``doc_id``, with nulls last. Adds
    ``n_removed_chars`` and ``removed_spans``. Each span has ``start`` and ``end`` (code point offsets into the
    original text), ``is_passage`` (false if it contains only short lines) and ``first_doc_id`` (the lowest id of
    a document that retains part of it). Whitespace around a span is preserved.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same rank, id and text
    are treated as one document and get the same result; if only the text differs, its hash breaks the tie. All
    rows are preserved, empty input gives empty output, and existing output columns are overwritten.
    """
    rank_cols = (
        [F.isnull(rank).alias("has_no_rank"), F.col(rank).alias("rank")] if rank else []
    )
    doc_key = F.struct(
        *rank_cols,
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    duplicates_col = unique_column_name(docs, "_repeats")
    texts = docs.select(
        doc_key.alias("document"),
        F.lit(0).alias("offset"),
        sanitize_text().alias("text"),
    )
    texts = texts.withColumn(
        "document",
        F.col("document").cast(texts.schema["document"].dataType.simpleString()),
    )
    duplicates = materialize(
        _repeats(texts, units).select(F.struct("*").alias(duplicates_col))
    )
    return (
        docs.join(
            broadcast_if_small(duplicates),
            doc_key == F.col(duplicates_col)["document"],
            "left",
        )
        .withColumn(
            "removed_spans", F.coalesce(F.col(duplicates_col)["spans"], F.array())
        )
        .withColumn(
            "n_removed_chars",
            F.expr(
                "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start)"
            ),
        )
        .withColumn("text", remove_spans("removed_spans"))
        .drop(duplicates_col)
    )
