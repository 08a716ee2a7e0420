"""Tests for the toxicity classifier. The insults are made-up words."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    prose,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_dicts, create_df
from tieout.llm import queries, toxicity
from tieout.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["grumpfizz", "blörkwad", "zzyx"]


def generate_document(rng, is_toxic):
    """Return a random text and its single toxic sentence, which is None if the text is not toxic."""
    sentences = [
        prose(rng, rng.randint(3, 12), "xb") for _ in range(rng.randint(1, 15))
    ]
    toxic_sentence = (
        f"{prose(rng, 3, 'xb')} {rng.choice(INSULTS)} {prose(rng, 2, 'xb')}"
        if is_toxic
        else None
    )
    sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
    return (
        "".join(
            sentence + rng.choice([". ", "!\n", "? "])
            for sentence in sentences
            if sentence
        ),
        toxic_sentence,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, generate_document(rng, doc_id % 5 == 0)[0]) for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_docs = [
        docs[0],
        (400, None),
        (401, ""),
        (402, "unlabelled"),
        (None, "no id"),
    ]
    edge_case_labels = [
        (0, 0),
        (5, 1),
        (400, 1),
        (401, 1),
        (402, None),
        (999, 1),
        (None, 1),
    ]
    docs = with_conflicting_columns(
        create_df(spark, docs + edge_case_docs, TEXTS_SCHEMA), "toxic"
    )
    return train_toxicity(
        docs,
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        max_per_label=200,
    )


def test_model_trained_on_document_labels_finds_toxic_sentence(spark, model):
    rng = random.Random(2)
    test_docs = [generate_document(rng, i % 2) for i in range(200)]
    for row in collect_dicts(
        score_toxicity(create_texts_df(spark, (text for text, _ in test_docs)), model)
    ):
        toxic_sentence = test_docs[row["doc_id"]][1]
        assert [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ] == [toxic_sentence] * bool(toxic_sentence)
        assert row["score"] > 0.9 if toxic_sentence else row["score"] < 0.1


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    low_confidence_model = ToxicityModel(model.features, model.weights / 2)
    (row,) = collect_dicts(
        score_toxicity(
            create_texts_df(spark, ["grumpfizz one. grumpy. blörkwad two"]),
            low_confidence_model,
            0,
        )
    )
    scores = [sentence["score"] for sentence in row["offending"]]
    assert len(scores) == 3 and scores[1] == 0 < min(scores[0], scores[2])
    assert row["score"] == pytest.approx(1 - math.prod(1 - score for score in scores))


def reference_noisy_or(sentences, get_weight):
    """Return the noisy-OR of the sentence scores, where each sentence is a list of features."""
    weight_sums = (sum(map(get_weight, sentence)) for sentence in sentences)
    return 1 - math.prod(
        1 - 1 / (1 + math.exp(8 - total)) for total in weight_sums if total
    )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    weights = {"ugh": 2.0, "bah": 3.5, "pfui": 7.0}
    features = toxicity._SentenceBatch(pa.array([" ".join(weights)])).features[:, -1]
    fragments = [
        word + sep
        for word in (*weights, "UGH", "fine", "pfuii")
        for sep in (" ", ", ", ". ", "!", "?\n", "\n")
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    model = ToxicityModel(features, np.array(list(weights.values())))
    for row in collect_dicts(score_toxicity(create_texts_df(spark, texts), model)):
        sentences = [
            re.findall(r"\w+", part)
            for part in re.split(r"[.!?](?!\w)|\n", row["text"].lower())
        ]
        assert row["score"] == pytest.approx(
            reference_noisy_or(sentences, lambda word: weights.get(word, 0))
        )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    documents = rng.integers(0, 6, (20, 3, 2))
    is_toxic = rng.random(20) < 0.4
    weights = rng.uniform(1, 5, 6)

    def loss(params):
        scores = (
            reference_noisy_or(document, params.__getitem__) for document in documents
        )
        return -sum(
            math.log(0.003 + (score if toxic else 1 - score))
            for score, toxic in zip(scores, is_toxic)
        )

    gradient = toxicity._loss_gradient(
        weights, documents.ravel(), np.arange(120) // 2, np.arange(60) // 3, is_toxic
    )
    assert gradient == pytest.approx(
        [
            (loss(weights + step) - loss(weights - step)) / 2e-5
            for step in 1e-5 * np.eye(6)
        ]
    )


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = "Fine words. " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, long_text + "“ZZYX”"),
        (None, "zzyx"),
        (None, "zzyx"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(
            create_df(spark, rows, TEXTS_SCHEMA), "score", "_result"
        ),
        model,
    )
    expected = {(1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 0): 1, (5, 1): 1, (None, 1): 2}
    assert (
        bag(scored.filter("_result = 'clash'").selectExpr("doc_id", "round(score, 1)"))
        == expected
    )


def test_model_trained_on_empty_data_scores_zero(spark):
    empty_model = train_toxicity(
        create_df(spark, [], TEXTS_SCHEMA), create_df(spark, [], LABELS_SCHEMA)
    )
    assert bag(
        score_toxicity(create_texts_df(spark, ["zzyx"]), empty_model).select("score")
    ) == {(0,): 1}
    assert score_toxicity(create_df(spark, [], TEXTS_SCHEMA), empty_model).count() == 0


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(data_root / "sf0.1", "labels")
    }
    scored = [
        row
        for row in collect_dicts(queries.toxicity(spark, data_root / "sf0.1"))
        if row["held_out"]
    ]
    flagged_ids = {
        row["doc_id"] for row in scored if row["predicted"] and row["doc_id"] in labels
    }
    toxic_ids = {row["doc_id"] for row in scored if labels.get(row["doc_id"])}
    # Allow for label noise: about 5% of the documents labeled toxic contain no offensive word.
    assert (
        len(flagged_ids & toxic_ids)
        >= 0.9 * max(len(flagged_ids), len(toxic_ids))
        > 100
    )
