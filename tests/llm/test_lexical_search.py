import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    lower_ascii,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from tieout.llm import lexical_search, queries
from tieout.llm.lexical_search import Bm25, search

ITEMS_SCHEMA = "item_id STRING, text STRING"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_bm25_search(docs, items, k=10, k1=12, b=75):
    """Return the top ``k`` documents per item by computing BM25 for every item-document pair."""
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    query_terms, rows = defaultdict(set), Counter()
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in terms
            if t in counts
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )
    return rows


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_bytes"), [(10, 12, 75, 1 << 20), (3, 0, 100, 4000)]
)
def test_ranks_match_brute_force_with_single_or_multiple_blocks(
    spark, k, k1, b, block_bytes
):
    rng = random.Random(k)
    texts = [
        prose(rng, rng.randint(1, 60), rng.choice(["xa", "xb", "xc"]))
        for _ in range(300)
    ]
    docs = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(10**12), 900)]
    items = [
        (f"item {i}", rng.choice(texts).upper() + " " + prose(rng, 9))
        for i in range(16)
    ]
    result_df = search(
        create_df(spark, docs, TEXTS_SCHEMA).repartition(3),
        create_df(spark, items, ITEMS_SCHEMA),
        k,
        Bm25(k1, b),
        block_bytes,
    )
    assert bag(result_df) == reference_bm25_search(docs, items, k, k1, b)


def test_scores_each_equivalence_class_once_and_breaks_ties_by_doc_id(
    spark, monkeypatch
):
    docs = [
        (doc_id, f"{('left', 'right', 'neither')[doc_id % 3]} own{doc_id}")
        for doc_id in range(3000)
    ]
    class_counts = []
    original_leading_classes = lexical_search._leading_classes

    def spy_leading_classes(classes_df, *args):
        class_counts.append(classes_df.count())
        return original_leading_classes(classes_df, *args)

    monkeypatch.setattr(lexical_search, "_leading_classes", spy_leading_classes)
    result_df = search(
        create_df(spark, docs[::-1], TEXTS_SCHEMA).repartition(4),
        create_df(spark, [("q", "left, RIGHT")], ITEMS_SCHEMA),
        k=5,
    )
    assert sorted(bag(result_df.select("rank", "doc_id"))) == list(
        enumerate([0, 1, 3, 4, 6], 1)
    )
    assert class_counts == [2]


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Élan_vital"),
        (4, "Élan_vital"),
        (4, "vital"),
        (None, "élan vital"),
    ]
    docs += [(5, "filler " * 400_000 + "needle"), (None, "vital"), (6, "élan")]
    items = [
        ("a", "vital vital"),
        ("a", "Élan"),
        (None, "NEEDLE"),
        ("null", None),
        ("empty", ""),
        ("none", "unheard"),
    ]
    items += [("long", " ".join(map(str, range(50_000))) + " élan")]
    conflicting_columns = "score", "rank", "bag", "m", "found", "terms", "item"
    docs_df = with_conflicting_columns(
        create_df(spark, docs, TEXTS_SCHEMA), *conflicting_columns
    )
    items_df = with_conflicting_columns(
        create_df(spark, items, ITEMS_SCHEMA), *conflicting_columns
    )
    expected = reference_bm25_search(docs, items)
    assert {item_id for item_id, *_ in expected} == {"a", None, "long"}
    assert bag(search(docs_df, items_df)) == expected
    assert (
        search(docs_df.limit(0), items_df).count()
        == search(docs_df, items_df.limit(0)).count()
        == 0
    )


def test_term_present_in_every_document_returns_no_results(spark):
    docs_df = create_df(spark, [(doc_id, "the") for doc_id in range(600)], TEXTS_SCHEMA)
    assert search(docs_df, create_df(spark, [("q", "the")], ITEMS_SCHEMA)).count() == 0


def test_sample_document_ranks_match_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.01"
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_table(sf_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_sample_table(sf_dir, "benchmark")
    ]
    result_df = queries.lexical_search(spark, sf_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert bag(result_df) == reference_bm25_search(docs, items, k1=8, b=90)
