"""Toxicity scoring with multiple-instance learning.

A logistic model scores each sentence from its words and their stems. A document is toxic if any sentence is,
so its score is the noisy-or ``1 - prod(1 - p)`` of its sentence scores. The model is trained through that formula
and learns to identify toxic sentences from document-level labels alone (Viola, Platt and Zhang, "Multiple
Instance Boosting for Object Detection", 2005). Weights are non-negative, so benign words cannot offset toxic ones.

Scoring is a narrow transformation and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import (
    iter_chunks,
    to_list_array,
    chunked_udf,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tieout.llm.scratch import materialize
from tieout.llm.words import ALPHANUMERIC, TokenizedTexts, sliding_uint64, mix64
from tieout.operators.joins import union_all

_STEM_BYTES = (4, 5, 6, 7)
# A candidate feature must be at least _MIN_LIFT times as frequent in toxic documents as in clean ones, and
# statistically significant: its likelihood-ratio statistic must be at least _MIN_EVIDENCE.
_MIN_LIFT = 3
_MIN_EVIDENCE = 7
# Intercept of the sentence model, in log-odds.
_BIAS = -8.0
# Assumed fraction of incorrect labels. Prevents the model from learning spurious words to fit them.
_LABEL_NOISE = 0.003
# Sentence dropout rate for toxic documents when training features with strong evidence,
# so that a toxic term gets weight even if it only ever co-occurs with others.
_DROPOUT = 0.3
_STRONG_EVIDENCE = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model with one weight per hashed word or stem in ``features``."""

    features: np.ndarray
    weights: np.ndarray


class _SentenceBatch:
    """Tokenized sentences for a chunk of texts. ``kinds[w]`` is the vocabulary index of word ``w`` and selects a
    row of ``features``: one hash per stem length (0 if the word is too short), followed by the full word's hash.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        self.words = words = TokenizedTexts(normalized, ALPHANUMERIC)
        is_terminator = (
            (words.data == ord("."))
            | (words.data == ord("!"))
            | (words.data == ord("?"))
        )
        self.first = words.openers(
            np.flatnonzero(
                is_terminator[:-1] & ~words.inside[1:] | (words.data[:-1] == ord("\n"))
            )
        )
        self.lengths = np.diff(self.first, append=len(words.starts))
        self.owners = words.owners[self.first]
        self.of_word = np.repeat(np.arange(len(self.first)), self.lengths)

        self.kinds, vocab_hashes = pd.factorize(words.hashes())
        word_idx = np.zeros(len(vocab_hashes), np.int64)
        word_idx[self.kinds] = np.arange(len(self.kinds))
        prefixes = sliding_uint64(words.raw)[words.starts[word_idx]]
        word_sizes = (words.ends - words.starts)[word_idx]
        stem_hashes = (
            mix64(prefixes << 64 - 8 * size | size) * (word_sizes >= size)
            for size in _STEM_BYTES
        )
        self.features = np.column_stack((*stem_hashes, vocab_hashes)).view(np.int64)

    def lookup(self, known_features: pd.Index) -> np.ndarray:
        """Return the indices in ``known_features`` of each distinct word's features, or -1 where absent."""
        return known_features.get_indexer(self.features.ravel()).reshape(
            self.features.shape
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        *named_columns(toxic="bool_or(CAST(toxic AS BOOLEAN))")
    )
    sample = union_all(
        doc_labels.where(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for is_toxic in (False, True)
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = (
        labelled.groupBy("doc_id", "toxic")
        .agg(*named_columns(text="max(text)"))
        .select("toxic", "text")
        .distinct()
    )
    return materialize(examples.withColumn("example", F.xxhash64("toxic", "text")))


def _count_features(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic (``a``) and clean (``b``) examples containing each feature.

    ``support`` is a hash of that set of examples, and ``width`` ranks specificity from shortest stem to full word.
    """
    sentences = _SentenceBatch(examples["text"])
    codes, features = pd.factorize(sentences.features.ravel())
    pairs = pd.unique(sentences.kinds << 32 | sentences.words.owners)
    pairs = pd.unique(
        (
            codes.reshape(sentences.features.shape)[pairs >> 32] << 32
            | (pairs & 0xFFFFFFFF)[:, None]
        ).ravel()
    )
    feature_idx = pairs >> 32
    doc_idx = pairs & 0xFFFFFFFF
    n_toxic = np.bincount(
        feature_idx[np.array(examples["toxic"])[doc_idx]], minlength=len(features)
    )
    support, width = np.zeros((2, len(features)), np.int64)
    np.bitwise_xor.at(support, feature_idx, examples["example"].to_numpy()[doc_idx])
    width[codes] = np.arange(len(codes)) % sentences.features.shape[1]
    n_clean = np.bincount(feature_idx) - n_toxic
    return pa.record_batch(
        {
            "feature": features,
            "a": n_toxic,
            "b": n_clean,
            "support": support,
            "width": width,
        }
    )


def _select_candidate_features(examples: DataFrame) -> pa.Table:
    """Return the ``feature`` hashes significantly associated with toxic documents, with their ``evidence``.

    Among features that occur in exactly the same documents, only the most specific is kept, so "path" does not
    inherit the weight of "pathetic". All other candidates are kept; the sample size bounds their number.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_features(batch[rows])
            for batch in batches
            for rows in iter_chunks(batch["text"])
        )

    n_toxic, n_clean = (
        max(n, 1)
        for n in examples.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first()
    )

    def g_test_term(count_col: str, n_docs: int) -> str:
        return f"IF({count_col} = 0, 0, {count_col} * ln({count_col} / (a + b) * {(n_toxic + n_clean) / n_docs!r}D))"

    return (
        examples.mapInArrow(
            count_batches, "feature long, a long, b long, support long, width long"
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                a="sum(a)", b="sum(b)", support="bit_xor(support)", width="max(width)"
            )
        )
        .selectExpr(
            "*",
            f"2 * ({g_test_term('a', n_toxic)} + {g_test_term('b', n_clean)}) AS evidence",
        )
        .where(
            f"feature != 0 AND a * {n_clean} >= {_MIN_LIFT} * b * {n_toxic} AND evidence >= {_MIN_EVIDENCE}"
        )
        .groupBy("support", "evidence")
        .agg(*named_columns(feature="max(struct(width, feature)).feature"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])
    )


def _build_bags(examples: DataFrame, known_features: pd.Index) -> pa.Table:
    """Collect each example's label and ``(sentence, feature)`` pairs in a deterministic order."""

    @chunked_udf("array<struct<sentence: long, feature: long>>")
    def encode(texts: pa.Array) -> pa.Array:
        sentences = _SentenceBatch(texts)
        feature_idx = sentences.lookup(known_features)[sentences.kinds]
        word_idx, col_idx = np.nonzero(feature_idx >= 0)
        doc_idx = sentences.words.owners[word_idx]
        sentence_idx = sentences.of_word[word_idx] - np.searchsorted(
            sentences.owners, doc_idx
        )
        return to_list_array(
            to_struct_array(
                sentence=sentence_idx, feature=feature_idx[word_idx, col_idx]
            ),
            doc_idx,
            len(texts),
        )

    return (
        examples.select("example", "toxic", encode("text").alias("uses"))
        .toArrow()
        .sort_by("example")
    )


def _loss_gradient(
    weights: np.ndarray,
    feature_idx: np.ndarray,
    sentence_idx: np.ndarray,
    bag_idx: np.ndarray,
    is_toxic: np.ndarray,
    keep_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Compute the gradient of the document-level log loss.

    Sentence ``sentence_idx[i]`` contains feature ``feature_idx[i]``, and ``bag_idx`` maps sentences to documents.
    """
    # A sentence's hazard is -log(1 - p), so a document's hazard is the sum over its sentences.
    hazards = (
        np.logaddexp(
            0, _BIAS + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        )
        * keep_mask
    )
    p_clean = np.exp(-np.bincount(bag_idx, hazards, len(is_toxic)))
    hazard_grad = np.where(
        is_toxic,
        -p_clean / (1 - p_clean + _LABEL_NOISE),
        p_clean / (p_clean + _LABEL_NOISE),
    )
    return np.bincount(
        feature_idx,
        (hazard_grad[bag_idx] * -np.expm1(-hazards))[sentence_idx],
        len(weights),
    )


def _fit_weights(
    bags: pa.Table, evidence: np.ndarray, penalty: float, steps: int
) -> np.ndarray:
    """Maximise the noisy-or likelihood with projected Adam. Features with weaker evidence get a larger L1 penalty."""
    is_toxic = bags["toxic"].to_numpy()
    occurrences = bags["uses"].combine_chunks()
    sentence_pos, feature_idx = (
        column.to_numpy() for column in occurrences.flatten().flatten()
    )
    sentence_keys, sentence_idx = np.unique(
        pc.list_parent_indices(occurrences).to_numpy() << 32 | sentence_pos,
        return_inverse=True,
    )
    bag_idx = sentence_keys >> 32
    l1_penalties = penalty * (_MIN_EVIDENCE / evidence) ** 2

    def compute_gradient(keep_mask: np.ndarray | bool) -> np.ndarray:
        return (
            _loss_gradient(
                weights, feature_idx, sentence_idx, bag_idx, is_toxic, keep_mask
            )
            + l1_penalties
        )

    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, len(l1_penalties)))
    for step in range(1, steps + 1):
        dropout_grad = compute_gradient(
            ~is_toxic[bag_idx] | (rng.random(len(bag_idx)) >= _DROPOUT)
        )
        grad = np.where(
            evidence >= _STRONG_EVIDENCE, dropout_grad, compute_gradient(True)
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        lr = 0.3 * (1 - step / (steps + 1))
        weights = (
            weights
            - lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        ).clip(0)
    return weights


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    penalty: float = 0.3,
    steps: int = 200,
) -> ToxicityModel:
    """Train the sentence model on ``labels`` (``doc_id``, ``toxic``) and the full ``text`` of their documents.

    Samples up to ``max_per_label`` documents per label, taking those with the lowest ``doc_id`` hash.
    Null labels and labels without a matching document are ignored, conflicting labels resolve to toxic, and
    identical texts are deduplicated. Without usable training data, the model scores every text as non-toxic.
    """
    examples = _sample_examples(docs, labels, max_per_label)
    candidates = _select_candidate_features(examples)
    features = candidates["feature"].to_numpy()
    if not len(features):
        return ToxicityModel(features, np.zeros(0))
    weights = _fit_weights(
        _build_bags(examples, pd.Index(features)),
        candidates["evidence"].to_numpy(),
        penalty,
        steps,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, along with its ``offending`` sentences.

    ``offending`` holds ``(start, end, score)`` for each sentence scoring at least ``min_sentence_score``, with
    code point offsets spanning its first to last word. Sentences with no model features score 0, so length alone
    cannot make a text toxic. Null texts and texts without words also score 0. All rows are preserved, including
    duplicates, empty input gives empty output, and existing output columns are overwritten.
    """
    known_features = pd.Index(model.features)
    weights = np.append(model.weights, 0)

    @chunked_udf(
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    def noisy_or(texts: pa.Array) -> pa.Array:
        sentences = _SentenceBatch(texts)
        weight_sums = np.bincount(
            sentences.of_word,
            weights[sentences.lookup(known_features)].sum(axis=1)[sentences.kinds],
        )
        hazards = np.logaddexp(0, _BIAS + weight_sums) * (weight_sums > 0)
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= min_sentence_score)
        start, end = sentences.words.spans(
            sentences.first[flagged],
            sentences.first[flagged] + sentences.lengths[flagged],
        )
        return to_struct_array(
            score=0.0 - np.expm1(-np.bincount(sentences.owners, hazards, len(texts))),
            offending=to_list_array(
                to_struct_array(start=start, end=end, score=scores[flagged]),
                sentences.owners[flagged],
                len(texts),
            ),
        )

    return with_struct_fields(docs, noisy_or(sanitize_text()))
