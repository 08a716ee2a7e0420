"""Find and remove passages of benchmark items in training texts.

The normalised items are indexed in a generalised suffix automaton. The words of each text are streamed through it
to find the longest match ending at every word. A match counts once it reaches the length threshold or covers a
large enough fraction of its item.

Each automaton indexes a size-bounded block of items. A benchmark that fits in one block is broadcast, so the corpus
is not shuffled. A larger one stays distributed: a Bloom filter over all items rules out most texts in one pass, and
each remaining candidate is shuffled to the blocks it shares a word window with, whose automata are built on the
executors.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import (
    iter_chunks,
    to_list_array,
    chunked_udf,
    unique_column_name,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tieout.llm.scratch import materialize
from tieout.llm.spans import remove_spans
from tieout.llm.suffix_automaton import SuffixAutomaton
from tieout.llm.window_filter import (
    WindowBloomFilter,
    extract_item_windows,
    build_window_filter,
)
from tieout.llm.words import ALPHANUMERIC, TokenizedTexts
from tieout.operators.joins import broadcast_if_small
from tieout.operators.ordering import with_running_total

_OVERLAP_SCHEMA = """struct<n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<start: int, end: int, first_word: long, n_words: long>>>"""
# To limit skew, a block that receives more candidate text than this is salted across several tasks.
_SUSPECT_BYTES_PER_TASK = 32 << 20


def _encode_bigrams(token_ids: np.ndarray) -> np.ndarray:
    return token_ids[:-1].astype(np.int64) << 32 | token_ids[1:]


def _build_index(
    block: list[tuple[str, str]], max_words: int, get_window_width: Callable[[int], int]
) -> dict:
    """Build the suffix automaton for a block of items. ``windows`` maps its states to item ids by window width."""
    words = TokenizedTexts(
        pc.ascii_lower(pa.array([text for _, text in block], pa.string())), ALPHANUMERIC
    )
    encoded_words = pc.dictionary_encode(words.spelled())
    token_ids = encoded_words.indices.to_numpy()
    sequences = [
        sequence.tolist() for sequence in np.split(token_ids, words.first[1:-1])
    ]
    automaton, windows = SuffixAutomaton(), {}
    for sequence in sequences:
        automaton.add(sequence)
    for (item_id, _), sequence in zip(block, sequences):
        width = get_window_width(len(sequence))
        for state, length in automaton.matches(sequence, width):
            if length == width:
                windows.setdefault(state, {}).setdefault(width, set()).add(item_id)
    return {
        "vocabulary": encoded_words.dictionary,
        "word_pairs": pd.Index(_encode_bigrams(token_ids)).unique(),
        "automaton": vars(automaton),
        "windows": windows,
        "narrowest": min(
            (width for widths in windows.values() for width in widths),
            default=max_words,
        ),
    }


def _iter_matches(
    words: TokenizedTexts, index: dict, max_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(stop, width, state)`` for each window occurrence, where ``stop`` is the exclusive end word index.

    A match cannot span a bigram that appears in no item, so texts are split at those bigrams and segments
    shorter than the minimum window width are skipped.
    """
    automaton = SuffixAutomaton(**index["automaton"])
    windows = index["windows"]
    min_width = index["narrowest"]
    token_ids = (
        pc.index_in(words.spelled(), index["vocabulary"]).fill_null(-1).to_numpy()
    )
    is_boundary = np.ones(len(token_ids) + 1, bool)
    is_boundary[1:-1] = index["word_pairs"].get_indexer(_encode_bigrams(token_ids)) < 0
    is_boundary[words.first] = True
    boundaries = np.flatnonzero(is_boundary)
    may_match = (np.diff(boundaries) >= min_width) & (token_ids[boundaries[:-1]] >= 0)
    for start, end in zip(
        boundaries[:-1][may_match].tolist(), boundaries[1:][may_match].tolist()
    ):
        for stop, (state, length) in enumerate(
            automaton.matches(token_ids[start:end].tolist(), max_words), start + 1
        ):
            while length >= min_width:
                yield from (
                    (stop, width, state)
                    for width in windows.get(state, ())
                    if width <= length
                )
                state = automaton.link[state]
                length = automaton.longest[state]


def _compute_overlaps(
    texts: pa.Array, prior_overlaps: pa.Array, index: dict, max_words: int
) -> pa.StructArray:
    """Compute each text's overlap with the indexed items, merged with any ``prior_overlaps``."""
    words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in range(len(texts))]
    for text_index, overlap in enumerate(prior_overlaps.to_pylist()):
        if overlap:
            item_ids[text_index].update(overlap["item_ids"])
            for span in overlap["spans"]:
                is_hit[words.first[text_index] + span["first_word"] :][
                    : span["n_words"]
                ] = True
    matched_windows = set()
    for stop, width, state in _iter_matches(words, index, max_words):
        is_hit[stop - width : stop] = True
        matched_windows.add((words.owners[stop - 1], state, width))
    for text_index, state, width in matched_windows:
        item_ids[text_index] |= index["windows"][state][width]

    hit_indices = np.flatnonzero(is_hit)
    run_starts = np.flatnonzero(
        np.diff(hit_indices + words.owners[hit_indices], prepend=-2) != 1
    )
    first_words = hit_indices[run_starts]
    lengths = np.diff(run_starts, append=len(hit_indices))
    (start, end), text_indices = (
        words.spans(first_words, first_words + lengths),
        words.owners[first_words],
    )
    spans = to_struct_array(
        start=start,
        end=end,
        first_word=first_words - words.first[text_indices],
        n_words=lengths,
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(words.owners[hit_indices], minlength=len(texts)),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=to_list_array(spans, text_indices, len(texts)),
    )


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _suspects(docs: DataFrame, bloom_filter: WindowBloomFilter) -> DataFrame:
    """Return each distinct ``text`` with a Bloom filter hit, with its ``content`` hash and candidate ``windows``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(tuple(bloom_filter))

    @chunked_udf("array<long>")
    def find_candidate_windows(texts: pa.Array) -> pa.Array:
        return WindowBloomFilter(*broadcast_filter.value).suspicious(
            TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
        )

    candidates = (
        docs.select(sanitize_text().alias("text"))
        .withColumn("windows", find_candidate_windows("text"))
        .where("size(windows) > 0")
    )
    return materialize(
        candidates.withColumn("content", _content_hash(F.col("text"))).dropDuplicates(
            ["content"]
        )
    )


def _match_in_blocks(
    candidates: DataFrame, items: DataFrame, windows: DataFrame, match_fn: Callable
) -> DataFrame:
    """Match candidates against the blocks they share a window with; return ``item_ids`` and ``spans`` per ``content``."""
    candidate_blocks = candidates.selectExpr(
        "content", "explode(windows) AS window"
    ).join(windows, "window")
    block_texts = materialize(
        candidate_blocks.select("content", "block").distinct()
    ).join(candidates.drop("windows"), "content")
    salt_count_expr = f"sum(octet_length(text)) DIV {_SUSPECT_BYTES_PER_TASK} + 1"
    salt_counts = broadcast_if_small(
        materialize(
            block_texts.groupBy("block").agg(*named_columns(n_shares=salt_count_expr))
        )
    )
    salted_texts = block_texts.join(salt_counts, "block").selectExpr(
        "*", "pmod(xxhash64(content), n_shares) AS share"
    )
    replicated_items = items.join(salt_counts, "block").selectExpr(
        "*", "explode(sequence(0, n_shares - 1)) AS share"
    )
    cogrouped = (
        salted_texts.drop("n_shares")
        .groupBy("block", "share")
        .cogroup(replicated_items.drop("n_shares").groupBy("block", "share"))
    )
    agg_exprs = {
        field: f"flatten(collect_list(found.{field}))"
        for field in ("item_ids", "spans")
    }
    return (
        cogrouped.applyInArrow(match_fn, f"content binary, found {_OVERLAP_SCHEMA}")
        .groupBy("content")
        .agg(*named_columns(**agg_exprs))
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    block_bytes: int = 2 << 20,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A word is a hit if it is
    part of a match of ``max_words`` consecutive words of an item, or of the fraction ``max_coverage`` of the item
    if that is shorter. The output columns are ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted,
    distinct strings), ``spans`` of hit words (zero-based code point and word offsets) and ``clean_text``, the text
    with those spans removed.

    A null or empty text has no words and is left unchanged. Items without words match nothing, and a null
    ``item_id`` is reported as the empty string. Texts are never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns named like the output columns are replaced.

    Each automaton holds at most ``block_bytes`` of items plus one item. Either a single automaton or a Bloom filter
    of ``filter_bytes`` is broadcast to the executors; neither size affects the result.
    """
    if max_words < 1 or not 0 < max_coverage <= 1:
        raise ValueError(
            "max_words must be positive, and max_coverage above 0 and at most 1"
        )
    spark = docs.sparkSession
    overlap_col = unique_column_name(docs, "_overlap")
    coverage = Fraction(str(max_coverage))

    def get_window_width(n_words: int) -> int:
        return min(max_words, ceil(coverage * n_words))

    def match_block(texts: pa.Table, block: pa.Table) -> pa.Table:
        index = _build_index(
            list(zip(block["item_id"].to_pylist(), block["text"].to_pylist())),
            max_words,
            get_window_width,
        )
        chunks = (
            batch["text"][chunk_slice]
            for batch in texts.to_batches()
            for chunk_slice in iter_chunks(batch["text"])
        )
        results = [
            _compute_overlaps(chunk, pa.nulls(len(chunk)), index, max_words)
            for chunk in chunks
        ]
        return pa.table(
            {"content": texts["content"], "found": pa.chunked_array(results)}
            if results
            else {}
        )

    items = items.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    size_expr = "octet_length(item_id) + octet_length(text) + 1"
    if items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0] <= block_bytes:
        df = docs.withColumn(overlap_col, F.lit(None).cast(_OVERLAP_SCHEMA))
        broadcast_items = items.collect()
    else:
        items = with_running_total(items.distinct(), size_expr, ["item_id", "text"])
        items = materialize(
            items.selectExpr(
                "item_id", "text", f"running_total DIV {block_bytes} AS block"
            )
        )
        windows = materialize(extract_item_windows(items, get_window_width).distinct())
        candidates = _suspects(docs, build_window_filter(windows, filter_bytes))
        matches = materialize(
            _match_in_blocks(candidates, items, windows, match_block).select(
                F.struct("*").alias(overlap_col)
            )
        )
        join_condition = _content_hash(sanitize_text()) == F.col(overlap_col)["content"]
        df = docs.join(broadcast_if_small(matches), join_condition, "left")
        broadcast_items = []
    broadcast_index = spark.sparkContext.broadcast(
        _build_index(broadcast_items, max_words, get_window_width)
    )

    @chunked_udf(_OVERLAP_SCHEMA)
    def match_items(texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        return _compute_overlaps(
            texts, prior_overlaps, broadcast_index.value, max_words
        )

    df = df.withColumn(overlap_col, match_items(sanitize_text(), overlap_col))
    df = with_struct_fields(df, F.col(overlap_col)).drop(overlap_col)
    return df.withColumns(
        {"contaminated": F.col("n_hit") > 0, "clean_text": remove_spans("spans")}
    )
