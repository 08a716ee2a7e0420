"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bipolar (+1/-1) vector. A trigram is encoded by binding its three letters:
their vectors are rotated by position and multiplied elementwise. Texts and languages are encoded as the sum of
their trigram vectors, and each text is assigned the language with the highest cosine similarity (Joshi, Halseth
and Kanerva, "Language Geometry Using Random Indexing", 2016). Trigrams are weighted by the square root of their
count so that a few frequent ones do not dominate.

Training shuffles only trigram counts, and prediction requires no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    iter_chunks,
    chunked_udf,
    releases_memory,
    to_struct_array,
    sum_vectors,
    sanitize_text,
    with_struct_fields,
)
from tieout.llm.words import mix64

UNDETERMINED = "und"

_LETTER_BITS = 21
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: the sorted ``languages`` and a ``prototypes`` matrix with one row per language."""

    languages: list[str]
    prototypes: np.ndarray


def _count_trigrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(trigram, group, count)`` arrays with equal trigrams adjacent, given one group ID per text.

    Texts are lowercased and padded with a separator at both ends. Each run of non-letters becomes one separator.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f" {' '.join(lowercased.to_pylist())} ".encode("utf-32-le"), np.uint32
    )
    symbol_lookup = np.zeros(code_points.max() + 1, np.int64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        symbol_lookup[code_point] = code_point * (
            unicodedata.category(chr(code_point))[0] in "LM"
        )
    symbols = symbol_lookup[code_points]
    symbol_groups = np.repeat(group_ids, pc.utf8_length(lowercased).to_numpy() + 1)
    keep_mask = (symbols[1:] | symbols[:-1]) != 0
    symbols = np.concatenate(([0], symbols[1:][keep_mask], [0]))
    symbol_groups = symbol_groups[keep_mask]
    center_is_letter = symbols[1:-1] != 0
    trigrams = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )[center_is_letter]
    encoded = pc.dictionary_encode(pa.array(trigrams))
    pairs = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | symbol_groups[center_is_letter]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return encoded.dictionary.to_numpy()[pairs >> 32], pairs & 0xFFFFFFFF, counts


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit vector. A set bit represents -1, so XOR is equivalent to multiplication."""
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) << _LETTER_BITS
    packed_bits = np.zeros((len(trigrams), len(lanes)), "<u8")
    for position in range(3):
        letters, letter_indices = np.unique(
            trigrams >> position * _LETTER_BITS & _LETTER_MASK, return_inverse=True
        )
        packed_bits ^= np.roll(
            mix64(letters.view(np.uint64)[:, None] | lanes), position, axis=1
        )[letter_indices]
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def _bundle_trigrams(
    trigrams: np.ndarray, group_ids: np.ndarray, counts: np.ndarray, acc: np.ndarray
) -> np.ndarray:
    """Add each trigram's vector to its group's row. Integer weights make the sum independent of order."""
    weights = np.rint(4 * np.sqrt(counts))
    is_first = np.diff(trigrams, prepend=-1) != 0
    unique_trigrams = trigrams[is_first]
    trigram_indices = np.cumsum(is_first) - 1
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        bits = _bind_trigrams(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], acc.shape[1]
        )
        chunk = slice(*np.searchsorted(trigram_indices, [start, start + len(bits)]))
        weight_matrix = np.zeros((len(acc), len(bits)), acc.dtype)
        weight_matrix[group_ids[chunk], trigram_indices[chunk] - start] = (
            -2 * weights[chunk]
        )
        acc += weight_matrix @ bits.astype(acc.dtype)
    return acc + np.bincount(group_ids, weights, len(acc))[:, None]


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 4096
) -> LanguageProfiles:
    """Fit one prototype vector per non-null ``lang`` from the full ``text`` of all its rows.

    Languages whose texts contain no letters are skipped, and empty input yields a model with no languages.
    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")
    labeled_df = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    @releases_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for chunk in iter_chunks(batch["text"]):
                yield pa.record_batch(
                    list(_count_trigrams(batch["text"][chunk], keys[chunk])),
                    ["trigram", "key", "n"],
                )

    @releases_memory
    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, group_ids = np.unique(batch["key"].to_numpy(), return_inverse=True)
            sums = _bundle_trigrams(
                batch["trigram"].to_numpy(),
                group_ids,
                batch["n"].to_numpy(),
                np.zeros((len(keys), dimensions)),
            )
            yield pa.record_batch({"key": keys, "vector": list(sums.astype(np.int64))})

    grouped_counts = labeled_df.mapInArrow(
        count_partition, "trigram long, key long, n long"
    ).groupBy("trigram", "key")
    sums = sum_vectors(
        grouped_counts.agg(F.sum("n").alias("n")).mapInArrow(
            bundle_partition, "key long, vector array<long>"
        )
    )
    prototypes = np.array([sums[key] for key in sorted(sums)], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles([languages[key] for key in sorted(sums)], prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its cosine similarity, ``score``, clipped below at 0.

    Also adds ``n_trigrams``, the number of distinct trigrams. The score tends to increase with this count.

    Only ``text`` is read, without truncation. Null texts and texts with no letters get ``und`` and a score of 0,
    as do all texts if the model has no languages. Ties go to the language that sorts first. All rows are preserved,
    including duplicates, and empty input returns no rows. Existing columns with the output names are overwritten.
    """
    labels = [*profiles.languages, UNDETERMINED]
    dimensions = profiles.prototypes.shape[1]
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    @chunked_udf("lang_pred string, score double, n_trigrams long")
    def predict_language(texts: pa.Array) -> pa.Array:
        prototypes = prototypes_bc.value
        row_indices = np.arange(len(texts))
        trigrams, text_indices, counts = _count_trigrams(texts, row_indices)
        vectors = _bundle_trigrams(
            trigrams,
            text_indices,
            counts,
            np.zeros((len(texts), dimensions), np.float32),
        )
        norms = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        cosines = np.column_stack(
            (
                vectors @ prototypes.T / np.maximum(norms, 1),
                np.full(len(texts), -np.inf),
            )
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, cosines.argmax(axis=1), len(prototypes))
        score = cosines[row_indices, label_indices].clip(0, 1)
        n_trigrams = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(
            lang_pred=pa.array(labels).take(label_indices),
            score=score,
            n_trigrams=n_trigrams,
        )

    return with_struct_fields(docs, predict_language(sanitize_text()))
