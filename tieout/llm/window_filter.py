"""A fixed-size Bloom filter over word windows (n-grams), used to rule out texts with no matching window.

There are no false negatives. The false positive rate increases with the number of windows inserted.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.functions.sql import named_columns
from tieout.llm.batches import iter_chunks, to_list_array
from tieout.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    positions_within_runs,
    hash_spans,
    mix64,
)

_BITS_PER_WINDOW = 8


def _extract_windows(
    words: TokenizedTexts, word_hashes: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every sliding window of ``widths[t]`` words in each text ``t``."""
    window_counts = np.maximum(words.counts - widths + 1, 0) * (widths > 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = words.first[text_indices] + positions_within_runs(window_counts)
    return hash_spans(word_hashes, starts, starts + widths[text_indices]), text_indices


def _bit_position(
    window_hashes: np.ndarray, seed: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's bit position for ``seed``, as the index of a 64-bit slot and a bit mask."""
    seeded_hashes = mix64(window_hashes + np.uint64(seed))
    return ((seeded_hashes >> 6) % np.uint64(n_slots)).view(np.int64), (
        np.uint64(1) << (seeded_hashes & 63)
    ).view(np.int64)


class WindowBloomFilter(NamedTuple):
    """A Bloom filter's bit array (``bits``) and the distinct ``widths``, in words, of the inserted windows."""

    bits: np.ndarray
    widths: np.ndarray

    def suspicious(self, words: TokenizedTexts) -> pa.ListArray:
        """Return, for each text, the distinct hashes of its windows that may be in the filter."""
        word_hashes = words.hashes()
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            window_hashes, text_indices = _extract_windows(
                words, word_hashes, np.full(len(words.counts), width)
            )
            for seed in range(_BITS_PER_WINDOW):
                slot, mask = _bit_position(window_hashes, seed, len(self.bits))
                is_set = self.bits[slot] & mask != 0
                window_hashes = window_hashes[is_set]
                text_indices = text_indices[is_set]
            candidates.append((text_indices, window_hashes.view(np.int64)))
        text_indices, window_hashes = np.unique(np.hstack(candidates), axis=1)
        return to_list_array(window_hashes.copy(), text_indices, len(words.counts))


def extract_item_windows(items: DataFrame, width_fn: Callable[[int], int]) -> DataFrame:
    """Return the hash (``window``), ``width`` and ``block`` of every sliding window in each ``text``.

    A text of ``n`` words uses windows of ``width_fn(n)`` words.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            words = TokenizedTexts(pc.ascii_lower(chunk["text"]), ALPHANUMERIC)
            widths = np.array([width_fn(n) for n in words.counts.tolist()])
            window_hashes, text_indices = _extract_windows(
                words, words.hashes(), widths
            )
            columns = [
                window_hashes.view(np.int64),
                widths[text_indices],
                chunk["block"].take(text_indices),
            ]
            yield pa.record_batch(columns, ["window", "width", "block"])

    return items.select("text", "block").mapInArrow(
        hash_windows, "window long, width long, block long"
    )


def build_window_filter(windows: DataFrame, n_bytes: int) -> WindowBloomFilter:
    """Build a Bloom filter of ``n_bytes`` from the output of :func:`extract_item_windows`."""
    n_slots = max(n_bytes // 8, 1)

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for window_hashes in (
            batch["window"].to_numpy().view(np.uint64) for batch in batches
        ):
            for seed in range(_BITS_PER_WINDOW):
                yield pa.record_batch(
                    [*_bit_position(window_hashes, seed, n_slots)], ["slot", "mask"]
                )

    bit_positions = windows.select("window").mapInArrow(
        compute_bit_positions, "slot long, mask long"
    )
    slots = (
        bit_positions.groupBy("slot").agg(*named_columns(mask="bit_or(mask)")).toArrow()
    )
    bits = np.zeros(n_slots, np.int64)
    bits[slots["slot"].to_numpy()] = slots["mask"].to_numpy()
    return WindowBloomFilter(
        bits, windows.select("width").distinct().toArrow()["width"].to_numpy()
    )
