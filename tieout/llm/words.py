"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which byte values count as word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# Odd 64-bit multipliers with well-distributed bits: the golden ratio and the two SplitMix64 finalizer constants.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(HASH_MULTIPLIERS[1])
    values = (values ^ (values >> 27)) * np.uint64(HASH_MULTIPLIERS[2])
    return values ^ (values >> 31)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def hash_spans(
    hashes: np.ndarray, start: np.ndarray, stop: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute an order-sensitive, position-independent rolling hash of each span ``hashes[start:stop]``."""
    base = HASH_MULTIPLIERS[variant]
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), (hashes * powers).cumsum()))
    return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])


class TokenizedTexts:
    """A batch of non-null texts tokenized into words.

    ``data`` holds the concatenated texts, each followed by a space and a line feed. Text ``t`` starts at byte offset
    ``bounds[t]`` and has ``counts[t]`` words, starting at word index ``first[t]``. Word ``w`` is
    ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), " \n", ""
        )
        self.bounds = np.frombuffer(
            terminated_texts.buffers()[1], np.int32, len(texts) + 1
        ).astype(np.int64)
        self.raw = terminated_texts.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.inside = np.frombuffer(self.raw.translate(word_byte_table), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(([0], np.cumsum(self.ends - self.starts))).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.inside])]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_indices = positions_within_runs(block_counts)
        block_offsets = np.repeat(self.starts, block_counts) + 8 * block_indices
        excess_bits = 8 * np.maximum(
            block_offsets + 8 - np.repeat(self.ends, block_counts), 0
        )
        block_hashes = mix64(
            sliding_uint64(self.raw)[block_offsets] << excess_bits.view(np.uint64)
        ) + block_indices.view(np.uint64)
        return mix64(
            np.add.reduceat(mix64(block_hashes), np.cumsum(block_counts) - block_counts)
            + lengths.view(np.uint64)
        )

    def openers(self, break_offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the first word in each text and the first word at or after each given byte offset."""
        is_segment_start = np.zeros(len(self.starts) + 1, bool)
        is_segment_start[self.first] = is_segment_start[
            np.searchsorted(self.starts, break_offsets)
        ] = True
        return np.flatnonzero(is_segment_start[:-1])

    def spans(
        self, word_start: np.ndarray, word_stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to zero-based, end-exclusive code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.bounds[self.owners[word_start]],
                self.starts[word_start],
                self.ends[word_stop - 1],
            )
        )
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )
