import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.support import (
    prose,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.mixing import MixConfig, mix_sources, plan_mix

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    doc_counts = {"hot": 120, "Zed": 3, "a": 40, "": 10, "～": 30, "😀": 25, None: 20}
    rows = [
        (prose(rng, rng.randint(1, 30)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    edge_cases = [
        (None, "no\tid\n", "a"),
        (900, None, "a"),
        (901, " ", "blank"),
        (902, prose(rng, 3000), "long"),
    ]
    return (
        rows
        + edge_cases
        + [(903, " one repeated\xa0row of five words ", "repeats")] * 400
    )


def expected_targets(rows, weight_pattern=(3, 1, 2)):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(weight_pattern),
        )
    )
    targets, remaining = {}, Fraction(3, 2) * sizes.total()
    while capped := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return sizes, targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(plan, rows):
    sizes, targets = expected_targets(rows)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(float(target))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert (
            max(epochs) <= min(2, int(min(epochs)) + 1)
            and sum(n % 1 > 0 for n in epochs) <= 1
        )


def test_plan_meets_word_targets_regardless_of_row_order_and_partitioning(
    spark, corpus
):
    plan = plan_mix(
        with_conflicting_columns(
            create_df(spark, corpus, SOURCE_DOCS_SCHEMA), "size", "key", "pool"
        ),
        queries.MIX_CONFIG,
    )
    assert_meets_targets(collect_dicts(plan), corpus)
    assert bag(plan) == bag(
        plan_mix(
            create_df(spark, corpus[::-1], SOURCE_DOCS_SCHEMA).repartition(7),
            queries.MIX_CONFIG,
        )
    )


def test_mix_matches_planned_word_counts_without_python_udfs(spark, corpus):
    corpus = [*corpus, (904, prose(random.Random(2), 100_000), "long")]
    docs = with_conflicting_columns(
        create_df(spark, corpus, SOURCE_DOCS_SCHEMA), "epoch", "_plan", "share"
    )
    config = MixConfig(
        {"hot": 1, "a": 1, None: 0.1, "long": 30, "repeats": 1.234},
        volume=0.7,
        max_epochs=2.5,
    )
    mixed = mix_sources(docs, config)
    assert mixed.columns == docs.columns
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()

    texts = {doc_id: text for doc_id, text, _ in corpus}
    planned_words = Counter()
    actual_words = Counter()
    for row in collect_dicts(plan_mix(docs, config)):
        planned_words[row["doc_id"]] += row["taken"]
    for row in collect_dicts(mixed):
        assert (
            texts[row["doc_id"]].startswith(row["text"])
            and row["source"] in config.weights
        )
        assert row["epoch"] in (0, 1, 2) and row["_plan"] == "clash"
        actual_words[row["doc_id"]] += len(split_words(row["text"]))
    assert actual_words == planned_words


def test_max_epochs_cap_empty_input_and_negative_weights(spark):
    docs = create_df(spark, [(1, "a b", "x"), (2, "c", "y")], SOURCE_DOCS_SCHEMA)
    assert bag(
        plan_mix(docs, MixConfig((1,), volume=9, max_epochs=3)).select(
            "doc_id", "taken"
        )
    ) == {(1, 6): 1, (2, 3): 1}
    assert plan_mix(docs.limit(0), queries.MIX_CONFIG).count() == 0
    with pytest.raises(ValueError):
        MixConfig((1, -1))


def test_sample_document_mix_meets_targets(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert_meets_targets(collect_dicts(queries.source_mixing(spark, sample_dir)), rows)
