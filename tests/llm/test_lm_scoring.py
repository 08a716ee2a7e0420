import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    TEXTS_SCHEMA,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, collect_dicts, create_df
from tieout.llm import context_tree, queries
from tieout.llm.lm_scoring import score_texts

WORD_METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def binary_decisions(text, depth):
    """Yield ``(bit prefix, context with the most recent byte first, bit)`` for each bit of the encoded text."""
    encoded = (
        b"\n" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\n"
    )
    for pos in range(depth, len(encoded)):
        bits = f"{encoded[pos]:08b}"
        yield from (
            (bits[:n], encoded[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events):
    """Return the exact context tree weighting (CTW) probability of a node's ``(remaining context, bit)`` events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    children = {}
    for context, bit in events:
        if context:
            children.setdefault(context[0], []).append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def expected_word_metrics(text, counts):
    tokens = [*split_words(text), None]
    base_score = sum(
        math.log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return [
        len(tokens),
        sum(token in counts for token in tokens),
        counts.total(),
        pytest.approx(base_score),
    ]


@pytest.mark.parametrize(
    ("depth", "max_common_entries"), [(4, 40), (2, 0), (3, 1000), (6, 40)]
)
def test_scores_match_reference_implementation(spark, depth, max_common_entries):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["ab", "Abc", "é", "ba"], k=5)) for _ in range(5)]
    train_texts = [*texts, texts[0], None, " \t"]
    held_out_texts = ["AB\nabc  É", "unseen \x00😀", "", None, texts[1]]
    rows = (
        [(1, text) for text in train_texts]
        + [(2, text) for text in held_out_texts]
        + [(None, "ab")]
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "score", "key", "row", "trains"
    )
    scored = collect_dicts(
        score_texts(
            docs, F.col("doc_id") == 1, depth, max_common_entries=max_common_entries
        )
    )

    trees = {}
    for text in train_texts:
        for prefix, context, bit in binary_decisions(text, depth):
            trees.setdefault(prefix, []).append((context, bit))
    train_probs = {
        prefix: weighted_probability(events) for prefix, events in trees.items()
    }
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )

    def reference_score(text):
        return sum(
            math.log10(
                weighted_probability([*trees.get(prefix, []), (context, bit)])
                / train_probs.get(prefix, 1)
            )
            for prefix, context, bit in binary_decisions(text, depth)
        )

    expected = sorted(
        ((reference_score(text), text) for _, text in rows), key=lambda pair: pair[0]
    )
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row, (log10_p, text) in zip(
        sorted(scored, key=lambda row: row["score"]), expected, strict=True
    ):
        assert row["score"] == pytest.approx(log10_p)
        assert [row[name] for name in WORD_METRIC_COLUMNS] == expected_word_metrics(
            text, counts
        )


def test_skewed_context_is_split_and_probabilities_sum_to_one(spark, monkeypatch):
    original_subtrees = context_tree._subtrees
    max_subtree_sizes = []

    def spy_subtrees(*args):
        max_subtree_sizes.append(
            original_subtrees(*args)
            .groupBy("subtree")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_subtrees(*args)

    monkeypatch.setattr(context_tree, "_subtrees", spy_subtrees)
    key_expr = f"shiftleft(id % 256, 32) + {int.from_bytes(b' e') << 16} + id DIV 256 * 128 AS key"
    ngrams = spark.range(256 * 200).selectExpr(
        key_expr, "pmod(xxhash64(id), 7) * (id % 3) AS n_train", "1L AS n_all"
    )
    by_context = context_tree.with_log_probability(ngrams, 4).groupBy(
        F.expr("key & 65535")
    )
    assert [
        total for _, total in by_context.agg(F.sum(F.pow(10, "log10_p"))).collect()
    ] == pytest.approx([1] * 200)
    assert max_subtree_sizes == [512, 256]


def test_untrained_model_scores_eight_bits_per_byte_at_any_length(spark):
    docs = create_df(spark, [(1, "word " * 300_000), (2, None)], TEXTS_SCHEMA)
    scored = score_texts(docs, F.lit(False)).selectExpr(
        "n_bytes", "n_known", "round(bits_per_byte, 6)"
    )
    assert bag(scored) == {(1_500_001, 0, 8): 1, (1, 0, 8): 1}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_sample_documents_have_expected_baseline_and_low_bits_per_byte(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*split_words(texts[doc_id]), None]
    )
    scored = collect_dicts(queries.lm_scoring(spark, sample_dir).filter("held_out"))
    assert {row["doc_id"] for row in scored} == held_out_ids
    for row in scored:
        assert [row[name] for name in WORD_METRIC_COLUMNS] == expected_word_metrics(
            texts[row["doc_id"]], counts
        )
    assert sum(row["bits_per_byte"] for row in scored) / len(scored) < 3
