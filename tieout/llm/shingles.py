"""Word shingling and prefix filtering under multiple global orderings.

If two sets have a Jaccard similarity of at least ``t``, then under any global ordering of shingles their prefixes
overlap, where the prefix of a set of size ``n`` is its first ``n - ceil(t * n) + 1`` shingles. Every ordering used
here puts the corpus's frequent shingles last and sorts the rest by its own hash function.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from tieout.llm.batches import (
    iter_chunks,
    chunked_udf,
    releases_memory,
    to_struct_array,
    sum_vectors,
)
from tieout.llm.words import (
    NOT_SPACE,
    TokenizedTexts,
    positions_within_runs,
    hash_spans,
    mix64,
)

PARITY_WORDS = 8

_NUM_COUNTERS = 1 << 22
_NUM_COUNTER_BLOCKS = 256


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle ``width`` in words, and the inclusive Jaccard ``threshold`` at which two shingle sets are similar."""

    width: int
    threshold: Fraction

    def prefix_length(self, size: int) -> int:
        return size + -size * self.threshold.numerator // self.threshold.denominator + 1

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in order, and the number of shingles per text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = TokenizedTexts(pc.ascii_lower(texts), NOT_SPACE)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        starts = np.repeat(words.first[:-1], counts) + positions_within_runs(counts)
        stops = np.minimum(starts + self.width, np.repeat(words.first[1:], counts))
        return hash_spans(words.hashes(), starts, stops), counts

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        hashes, counts = self.occurrences(texts)
        for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
            shingles.sort()
            is_first_occurrence = np.ones(len(shingles), bool)
            is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
            yield shingles[is_first_occurrence]


def estimate_frequency_levels(texts: DataFrame, config: ShingleConfig) -> Broadcast:
    """Hash all shingles into a fixed number of counters and broadcast a log-scale frequency level for each counter.

    Level 0 covers counts below roughly twice the median of the counter's block, and each further level doubles
    that bound. A level 0 shingle is therefore guaranteed to occur in few documents.
    """

    @releases_memory
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                np.add.at(
                    counters,
                    config.occurrences(batch["text"][chunk])[0] % _NUM_COUNTERS,
                    1,
                )
        # Emit one block at a time to limit memory use, since each batch is copied several times off-heap.
        for block_id, block in enumerate(np.split(counters, _NUM_COUNTER_BLOCKS)):
            if block.any():
                yield pa.record_batch({"key": [block_id], "vector": [block]})

    def to_levels(block: np.ndarray) -> np.ndarray:
        return np.frexp(block // (2 * np.median(block) + 8))[1].astype(np.int8)

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "key long, vector array<long>"
    )
    levels = np.zeros(
        (_NUM_COUNTER_BLOCKS, _NUM_COUNTERS // _NUM_COUNTER_BLOCKS), np.uint8
    )
    for block_id, block in sum_vectors(partial_counts, to_levels, "tinyint").items():
        levels[block_id] = block
    return texts.sparkSession.sparkContext.broadcast(levels.ravel())


def shingle_profile(text: Column, config: ShingleConfig, levels: Broadcast) -> Column:
    """Return a struct of the per-text features used for candidate generation.

    ``size`` and ``digest`` describe the shingle set. ``parity`` is a bitmap whose Hamming distance between two sets
    is a lower bound on the size of their symmetric difference. ``prefix`` is the prefix under the first ordering,
    and its first ``n_rare`` shingles have level 0. The first ``n_sampled`` of those are all of the text's rare
    shingles in a fixed hash range shared by all texts; the prefix is extended if needed to include them.
    """
    sample_hash_limit = np.uint64(
        min(Fraction(5, 4) * (1 - config.threshold), 1) * (2**64 - 1)
    )

    @chunked_udf(
        "size long, digest binary, parity array<long>, prefix array<long>, n_rare int, n_sampled int"
    )
    def compute_profiles(texts: pa.Array) -> pa.Array:
        profiles = []
        for shingles in config.sets(texts):
            shingle_levels = levels.value[shingles % _NUM_COUNTERS]
            ordered = shingles[shingle_levels.argsort(kind="stable")]
            n_rare = len(shingles) - np.count_nonzero(shingle_levels)
            n_sampled = ordered[:n_rare].searchsorted(sample_hash_limit)
            prefix = ordered[
                : max(config.prefix_length(len(shingles)), n_sampled)
            ].view(np.int64)
            parity_bits = (
                np.bincount(
                    (shingles % (64 * PARITY_WORDS)).view(np.int64),
                    minlength=64 * PARITY_WORDS,
                )
                & 1
            )
            digest = blake2b(shingles, digest_size=16).digest()
            profiles.append(
                (
                    len(shingles),
                    digest,
                    np.packbits(parity_bits).view(np.int64),
                    prefix,
                    n_rare,
                    n_sampled,
                )
            )
        size, digest, parity, prefix, n_rare, n_sampled = map(list, zip(*profiles))
        counts = {"n_rare": np.int32(n_rare), "n_sampled": np.int32(n_sampled)}
        return to_struct_array(
            size=size, digest=digest, parity=parity, prefix=prefix, **counts
        )

    return compute_profiles(text)


def additional_prefixes(
    text: Column, config: ShingleConfig, levels: Broadcast, n_orders: int
) -> Column:
    """Return a text's prefix under each ordering after the first.

    Hashes are truncated to 32 bits, which cannot cause false negatives.
    """

    @chunked_udf("array<array<int>>")
    def compute_prefixes(texts: pa.Array) -> pa.Array:
        prefixes = []
        for shingles in config.sets(texts):
            level_bits = levels.value[shingles % _NUM_COUNTERS].astype(np.uint64) << 56
            orderings = (
                np.sort(level_bits | mix64(shingles + seed) >> 8)
                for seed in range(1, n_orders)
            )
            prefixes.append(
                [
                    sorted_keys[: config.prefix_length(len(shingles))].astype(np.int32)
                    for sorted_keys in orderings
                ]
            )
        return pa.array(prefixes, pa.list_(pa.list_(pa.int32())))

    return compute_prefixes(text)


def are_similar(left: Column, right: Column, config: ShingleConfig) -> Column:
    """Check whether the full shingle sets of two texts meet the Jaccard threshold, using exact integer arithmetic."""

    @chunked_udf("boolean")
    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks(right_texts):
            for left_set, right_set in zip(
                config.sets(left_texts[chunk]), config.sets(right_texts[chunk])
            ):
                n_shared = len(np.intersect1d(left_set, right_set, assume_unique=True))
                results.append(
                    n_shared
                    >= config.threshold * (len(left_set) + len(right_set) - n_shared)
                )
        return pa.array(results, pa.bool_())

    return verify_pairs(left, right)
