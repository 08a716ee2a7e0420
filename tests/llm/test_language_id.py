import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    TEXTS_SCHEMA,
    prose,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.language_id import identify_languages, fit_language_profiles

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    edge_cases = [
        (None, "xa"),
        ("", "xb"),
        ("1 2 3", "digits"),
        ("unlabelled words", None),
    ]
    return [
        (prose(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(20)
    ] + edge_cases


@pytest.fixture(scope="module")
def profiles(spark, examples):
    return fit_language_profiles(
        with_conflicting_columns(
            create_df(spark, examples, LABELLED_SCHEMA), "key", "n"
        )
    )


def trigram_weights(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + 3] for word in words for start in range(len(word) - 2)
    )
    return {
        trigram: (count / counts.total()) ** 0.5 for trigram, count in counts.items()
    }


def test_classifies_unseen_texts_with_score_close_to_trigram_cosine(
    spark, examples, profiles
):
    rng = random.Random(2)
    unseen_rows = [
        (prose(rng, rng.randint(2, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    weights_by_lang = {
        lang: trigram_weights(
            " ".join(text or "" for text, label in examples if label == lang)
        )
        for lang in SYLLABLES
    }
    for row in collect_dicts(
        identify_languages(create_df(spark, unseen_rows, LABELLED_SCHEMA), profiles)
    ):
        cosine = sum(
            weight * weights_by_lang[row["lang"]].get(trigram, 0)
            for trigram, weight in trigram_weights(row["text"]).items()
        )
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == pytest.approx(cosine, abs=0.08)


def test_prediction_depends_on_character_order(spark):
    profiles = fit_language_profiles(
        create_df(spark, [("abc", "forth"), ("cba", "back")], LABELLED_SCHEMA)
    )
    result_df = identify_languages(
        create_texts_df(spark, ["ABC!", "cba, cba"]), profiles
    )
    assert bag(result_df.selectExpr("doc_id", "lang_pred", "round(score, 4)")) == {
        (0, "forth", 1): 1,
        (1, "back", 1): 1,
    }


def test_prototypes_do_not_depend_on_partitioning(spark, examples, profiles):
    refitted = fit_language_profiles(
        create_df(spark, examples[::-1], LABELLED_SCHEMA).repartition(5)
    )
    assert refitted.languages == profiles.languages == sorted(SYLLABLES)
    assert np.array_equal(refitted.prototypes, profiles.prototypes)


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "1+3 😀"),
        (4, "\u0301"),
        (5, "7 " * 10**6 + "данеро"),
    ]
    rows += [(None, "takemi")] * 2
    result_df = identify_languages(
        with_conflicting_columns(
            create_df(spark, rows, TEXTS_SCHEMA), "score", "lang_pred"
        ),
        profiles,
    )
    assert bag(result_df.selectExpr("doc_id", "lang_pred", "score > 0")) == Counter(
        [(doc_id, "und", False) for doc_id in (1, 2, 3, 4)]
        + [(5, "xc", True), *[(None, "xa", True)] * 2]
    )
    assert identify_languages(create_df(spark, [], TEXTS_SCHEMA), profiles).count() == 0


def test_returns_undetermined_without_labels_and_rejects_too_many_languages(
    spark, examples
):
    empty_profiles = fit_language_profiles(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_by_key(
        identify_languages(create_texts_df(spark, ["words"]), empty_profiles),
        "lang_pred",
        "score",
    ) == {"und": 0}
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            create_df(spark, examples, LABELLED_SCHEMA), max_languages=2
        )


def test_accuracy_is_high_on_held_out_sample_documents(spark, data_root):
    labels_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(data_root / "sf0.01", "documents")
    }
    predictions = collect_dicts(
        queries.language_id(spark, data_root / "sf0.01").filter("held_out")
    )
    assert (
        sum(row["lang_pred"] == labels_by_id[row["doc_id"]] for row in predictions)
        >= 0.97 * len(predictions)
        > 150
    )
