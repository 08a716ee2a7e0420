"""Score texts with a byte-level context-tree model and a unigram word baseline.

The first pass counts the byte n-grams and words in all texts. Both sets of counts are stored in one distributed
table that grows with the corpus, where each entry's log probability is computed. The second pass sums the log
probabilities per text: a bounded number of the most frequent entries are broadcast for map-side lookup, and the
rest are resolved with a join. This keeps hot keys out of the shuffle without pruning the model.
"""

from collections.abc import Iterator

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
    to_struct_array,
    sanitize_text,
)
from tieout.llm.context_tree import with_log_probability
from tieout.llm.scratch import keeps_only_result, materialize
from tieout.llm.words import NOT_SPACE, TokenizedTexts, sliding_uint64

# N-gram keys are non-negative. Word keys are hashes with the sign bit set, and the end-of-text token is -1.
_WORD_BIT = np.uint64(1 << 63)
_END_TOKEN = -1
_KEYS_PER_FLUSH = 1 << 21


def _compute_token_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's words and end-of-text token, and each text's offset into the keys."""
    keys = np.insert(
        (words.hashes() | _WORD_BIT).view(np.int64), words.first[1:], _END_TOKEN
    )
    return keys, words.first + np.arange(len(words.first))


def _compute_ngram_keys(
    words: TokenizedTexts, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of each encoded byte, and each text's offset into the keys.

    A text is encoded as its words, each followed by a space, then a line feed. It is left-padded with line feeds.
    """
    keep_mask = words.inside.copy()
    data = words.data.copy()
    keep_mask[words.ends] = keep_mask[words.bounds[1:] - 1] = True
    data[words.ends] = ord(" ")
    encoded = data[keep_mask]
    offsets = np.concatenate(([0], np.flatnonzero(encoded == ord("\n")) + 1))
    padded = np.insert(encoded, np.repeat(offsets[:-1], depth), ord("\n"))
    ngrams = sliding_uint64(padded.tobytes()) & np.uint64((1 << 8 * (depth + 1)) - 1)
    cross_text_indices = (offsets[1:] + depth * np.arange(len(offsets) - 1))[
        :, None
    ] + np.arange(depth)
    return np.delete(ngrams, cross_text_indices.ravel()).view(np.int64), offsets


def _count(df: DataFrame, depth: int) -> DataFrame:
    """Count each n-gram and token ``key`` in the training rows (``n_train``) and in all rows (``n_all``)."""

    def merge_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, n_train, n_all = np.hstack(buffer)
        key_indices, unique_keys = pd.factorize(keys)
        sums = (
            np.bincount(key_indices, counts).astype(np.int64)
            for counts in (n_train, n_all)
        )
        return pa.record_batch([unique_keys, *sums], ["key", "n_train", "n_all"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for is_train in (True, False):
                texts = batch["text"].filter(pc.equal(batch["trains"], is_train))
                for chunk in iter_chunks(texts):
                    words = TokenizedTexts(pc.ascii_lower(texts[chunk]), NOT_SPACE)
                    keys, counts = np.unique(
                        np.hstack(
                            (
                                _compute_token_keys(words)[0],
                                _compute_ngram_keys(words, depth)[0],
                            )
                        ),
                        return_counts=True,
                    )
                    buffer.append(np.stack((keys, counts * is_train, counts)))
                    if (
                        sum(chunk_counts.shape[1] for chunk_counts in buffer)
                        >= _KEYS_PER_FLUSH
                    ):
                        yield merge_counts(buffer)
                        buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts_df = df.select("trains", "text").mapInArrow(
        count_partition, "key long, n_train long, n_all long"
    )
    return partial_counts_df.groupBy("key").agg(
        *named_columns(n_train="sum(n_train)", n_all="sum(n_all)")
    )


def _get_frequent_entries(model_df: DataFrame, max_entries: int) -> pa.Table:
    """Collect the most frequent entries, using a frequency threshold that selects at most ``max_entries``."""
    binned_df = model_df.selectExpr("*", "floor(8 * log2(n_all)) AS level")
    histogram = (
        binned_df.groupBy("level").count().toArrow().sort_by([("level", "descending")])
    )
    selected_levels = histogram["level"].to_numpy()[
        histogram["count"].to_numpy().cumsum() <= max_entries
    ]
    frequent_df = binned_df.where(F.col("level").isin(selected_levels.tolist()))
    return frequent_df.selectExpr("key", "log10_p", "n_train > 0 AS is_known").toArrow()


def _partial_scores(df: DataFrame, frequent_entries: pa.Table, depth: int) -> DataFrame:
    """Return each row's partial sums over the frequent entries, and the ``rare`` keys left to resolve with a join."""
    lookup_bc = df.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent_entries["key"].to_numpy()),
            np.append(frequent_entries["log10_p"], 0),
            np.append(frequent_entries["is_known"], False),
        )
    )

    @chunked_udf(
        "n_tokens long, n_bytes long, n_known long, base_score double, score double, rare array<long>"
    )
    def score_frequent_keys(texts: pa.Array) -> pa.Array:
        index, log10_p, is_known = lookup_bc.value
        words = TokenizedTexts(pc.ascii_lower(texts), NOT_SPACE)
        (tokens, token_offsets), (ngrams, ngram_offsets) = _compute_token_keys(
            words
        ), _compute_ngram_keys(words, depth)
        token_indices = index.get_indexer(tokens)
        ngram_indices = index.get_indexer(ngrams)
        rare_tokens = np.flatnonzero(token_indices < 0)
        rare_ngrams = np.flatnonzero(ngram_indices < 0)
        text_indices = (
            np.hstack(
                (
                    token_offsets.searchsorted(rare_tokens + 1),
                    ngram_offsets.searchsorted(rare_ngrams + 1),
                )
            )
            - 1
        )
        order = text_indices.argsort(kind="stable")
        return to_struct_array(
            n_tokens=np.diff(token_offsets),
            n_bytes=np.diff(ngram_offsets),
            n_known=np.add.reduceat(
                is_known[token_indices], token_offsets[:-1], dtype=np.int64
            ),
            base_score=np.add.reduceat(log10_p[token_indices], token_offsets[:-1]),
            score=np.add.reduceat(log10_p[ngram_indices], ngram_offsets[:-1]),
            rare=to_list_array(
                np.hstack((tokens[rare_tokens], ngrams[rare_ngrams]))[order],
                text_indices[order],
                len(texts),
            ),
        )

    sums_df = df.select("doc_id", score_frequent_keys("text").alias("sums"))
    return sums_df.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
    )


@keeps_only_result
def score_texts(
    docs: DataFrame,
    trains: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    max_common_entries: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score the full ``text`` of every row.

    Texts are lowercased (A-Z only) and split on ASCII whitespace, and an end-of-text token is appended. Returns
    one row per input row, with ``doc_id`` and:

    - ``score``, the log10 probability of the text under context-tree weighting with ``depth`` bytes of
      context, and ``bits_per_byte``, the equivalent code length divided by its ``n_bytes`` encoded bytes;
    - ``base_score``, the sum over its ``n_tokens`` of ``log10((c + smoothing) / (N + smoothing * (V + 1)))``,
      where ``c`` is the token's count, ``N`` (``train_tokens``) the total token count and ``V`` the vocabulary
      size, all from the training rows;
    - ``n_known``, the number of its tokens seen in training. Words are identified by a 63-bit hash.

    Null texts are treated as empty, so only the end-of-text token is scored. Rows are not deduplicated for
    training or scoring. With no training data, every byte costs eight bits. Extra columns are ignored, and empty
    input returns no rows. ``max_common_entries`` limits the broadcast size and does not affect the result.
    """
    input_df = docs.select(
        "doc_id",
        F.coalesce(trains, F.lit(False)).alias("trains"),
        sanitize_text().alias("text"),
    )
    counts_df = materialize(_count(input_df, depth))
    tokens_df = counts_df.where("key < 0")
    n_train, vocab_size = tokens_df.selectExpr(
        "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    unigram_prob = (F.col("n_train") + smoothing) / (
        n_train + smoothing * (vocab_size + 1)
    )
    ngrams_df = with_log_probability(counts_df.where("key >= 0"), depth)
    model_df = materialize(
        tokens_df.withColumn("log10_p", F.log10(unigram_prob)).unionByName(ngrams_df)
    )

    partial_scores_df = materialize(
        _partial_scores(
            input_df, _get_frequent_entries(model_df, max_common_entries), depth
        )
    )
    rare_scores_df = (
        partial_scores_df.selectExpr("row", "explode(rare) AS key")
        .join(model_df, "key")
        .groupBy("row")
        .agg(
            *named_columns(
                rare_known="count_if(key < 0 AND n_train > 0)",
                rare_base="sum(IF(key < 0, log10_p, 0))",
                rare_score="sum(IF(key < 0, 0, log10_p))",
            )
        )
    )
    return (
        partial_scores_df.join(rare_scores_df, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"{n_train}L AS train_tokens",
            "base_score + coalesce(rare_base, 0) AS base_score",
            "score + coalesce(rare_score, 0) AS score",
            "n_bytes",
        )
        .withColumn("bits_per_byte", F.expr("-score * log2(10) / n_bytes"))
    )
