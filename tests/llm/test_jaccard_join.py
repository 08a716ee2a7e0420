import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    reference_component_ids,
    prose,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, create_df
from tieout.llm import jaccard_join, queries
from tieout.llm.jaccard_join import drop_near_duplicates, group_similar, similar_pairs


def shingle_set(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    exact_threshold = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a & b and len(a & b) >= exact_threshold * len(a | b)
    ]


def expected_groups(rows, width, threshold):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingle_set(text, width) for _, text in rows]
    return Counter(
        zip(
            ids,
            map(len, sets),
            reference_component_ids(ids, find_similar_pairs(sets, threshold)),
        )
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = prose(rng, rng.randint(1, 2)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Generate texts with similarities around every tested threshold.

    Includes chains of edits, a near-duplicate cluster without its original, and texts with a tiny vocabulary.
    """
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([4, 12, 30, 70, 200])) for _ in range(30)]
    for _ in range(250):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2]))
        )
    original = prose(rng, 110)
    texts += [apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(120)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(100)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force(spark, families, width, threshold):
    long_text = prose(random.Random(2), 150_000)
    eleven_words = "a1 a2 a3 a4 a5 a6 a7 a8 a9 a10 a11"
    edge_cases = [
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, " \n"),
        (-5, "Two Words"),
        (-6, "two\twords"),
        (-7, "É"),
        (-8, "é"),
    ]
    edge_cases += [
        (-9, long_text),
        (-10, f"{long_text} more"),
        (-11, eleven_words),
        (-12, f"{eleven_words} a12"),
        (None, eleven_words),
        (None, "x"),
    ]
    rows = [*families, *edge_cases, families[0], (families[1][0], "the same id")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "node", "size", "key", "component_id"
    )
    assert bag(group_similar(docs_df, width, threshold)) == expected_groups(
        rows, width, threshold
    )


def test_pairs_include_all_links_between_distinct_shingle_sets(spark, families):
    min_id_by_set = {}
    for doc_id, text in sorted(families):
        min_id_by_set.setdefault(shingle_set(text, 3), doc_id)
    ids = list(min_id_by_set.values())
    near_duplicate_pairs = [
        (ids[j], ids[i], False) for i, j in find_similar_pairs(list(min_id_by_set), 0.8)
    ]
    exact_duplicate_pairs = [
        (doc_id, min_id_by_set[shingle_set(text, 3)], True)
        for doc_id, text in families
        if doc_id not in ids
    ]
    assert len(near_duplicate_pairs) > 1000 and exact_duplicate_pairs
    assert bag(
        similar_pairs(create_df(spark, families, TEXTS_SCHEMA), 3, 0.8)
    ) == Counter(near_duplicate_pairs + exact_duplicate_pairs)


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def spy_links(join, candidates):
        candidate_counts.append(candidates.count())
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", spy_links)
    original = prose(rng, 150)
    docs_df = create_texts_df(
        spark,
        [apply_random_edits(rng, original, 2) for _ in range(2000)]
        + [original, "other", None],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            docs_df.union(docs_df.filter("doc_id IN (0, 1, 2001)")), "_key", "key"
        )
    )
    assert bag(deduplicated_df.select("doc_id", "_key")) == {
        (0, "clash"): 1,
        (2001, "clash"): 1,
        (2002, "clash"): 1,
    }
    assert sum(candidate_counts) < 2 * 2000


def test_templated_texts_are_compared_once_in_small_tiles_without_missing_links(
    spark, monkeypatch
):
    rng = random.Random(4)
    comparison_counts = []
    original_merge = jaccard_join._JaccardJoin._merge_long_lists

    def spy_merge(join, postings_df):
        merged_df = original_merge(join, postings_df)
        comparison_counts.extend(
            sum(n for _, n in bag(df.select("token", "n_tests")))
            for df in (postings_df, merged_df)
        )
        return merged_df

    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 40)
    monkeypatch.setattr(jaccard_join._JaccardJoin, "_merge_long_lists", spy_merge)
    slots = [(prose(rng, 9), (f"left{slot}", f"right{slot}")) for slot in range(22)]
    texts = sorted(
        {
            " ".join(f"{prefix} {rng.choice(variants)}" for prefix, variants in slots)
            for _ in range(400)
        }
    )
    expected_pairs = find_similar_pairs([shingle_set(text, 3) for text in texts], 0.9)
    assert expected_pairs and bag(
        similar_pairs(create_texts_df(spark, texts), 3, 0.9)
    ) == Counter((j, i, False) for i, j in expected_pairs)
    assert comparison_counts[1] < 1.5 * len(texts) ** 2 < comparison_counts[0] / 3


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert bag(queries.jaccard_join(spark, sample_dir)) == expected_groups(rows, 3, 0.9)
