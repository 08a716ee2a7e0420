"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    lower_ascii,
    prose,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.decontamination import _suspects, decontaminate

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def build_item_windows(items, max_words, coverage=1):
    windows = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower_ascii(text))
        width = min(max_words, math.ceil(coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[start : start + width]), set()).add(
                str(item_id)
            )
    return windows


def reference_overlap(text, windows):
    """Return the text's words, the positions covered by a matching window, and the sorted ids of matching items."""
    words = WORD_PATTERN.findall(lower_ascii(text))
    hit_positions = set()
    item_ids = set()
    for width in set(map(len, windows)):
        for start in range(len(words) - width + 1):
            if matched_ids := windows.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return words, hit_positions, sorted(item_ids)


@pytest.mark.parametrize(
    ("max_words", "coverage", "block_bytes"),
    [(10, 1, 10_000), (5, 1, 150), (6, 0.5, 10_000)],
)
def test_hits_match_brute_force(spark, max_words, coverage, block_bytes):
    rng = random.Random(max_words)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é1"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(5, 16))) for item_id in range(14)] + [
        (3, generate_text(12)),
        (20, "rare"),
        (21, ""),
    ]
    texts = [generate_text(rng.randrange(60)) for _ in range(150)] + [
        f"x {item} rare y" for _, item in items
    ]
    windows = build_item_windows(items, max_words, coverage)
    result_df = decontaminate(
        create_texts_df(spark, texts),
        create_df(spark, items, ITEMS_SCHEMA),
        max_words,
        coverage,
        block_bytes,
    )
    for row in collect_dicts(result_df):
        words, hit_positions, item_ids = reference_overlap(row["text"], windows)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert WORD_PATTERN.findall(lower_ascii(row["clean_text"])) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]


def test_handles_edge_case_rows(spark):
    filler = "😀 filler " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "What is"),
        (4, "love"),
        (5, f"{filler}WHAT is… no, what is love?"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, *[(None, "no id")] * 2], TEXTS_SCHEMA),
        "spans",
        "_overlap",
        "n_hit",
    )
    items_df = create_df(
        spark,
        [(7, "What is love?"), (7, "What is love?"), (8, None), (None, "No id")],
        ITEMS_SCHEMA,
    )
    result_df = decontaminate(docs_df, items_df).filter("_overlap = 'clash'")
    assert bag(
        result_df.selectExpr("doc_id", "clean_text", "contaminated", "get(item_ids, 0)")
    ) == {
        **{(*row, False, None): 1 for row in rows[:4]},
        (5, f"{filler}WHAT is… no, ?", True, "7"): 1,
        (None, "", True, ""): 2,
    }
    assert (
        decontaminate(docs_df, items_df.limit(0)).filter("NOT contaminated").count()
        == 7
    )
    assert decontaminate(docs_df.limit(0), items_df).count() == 0


def test_sample_documents_match_brute_force(spark, sample_dir):
    windows = build_item_windows(
        [
            (item["item_id"], item["text"])
            for item in read_sample_table(sample_dir, "benchmark")
        ],
        10,
    )
    expected = {}
    for doc in read_sample_table(sample_dir, "documents"):
        words, hit_positions, item_ids = reference_overlap(doc["text"], windows)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc["doc_id"],
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] = 1
    assert any(row[-1] for row in expected)
    assert bag(queries.decontamination(spark, sample_dir).drop("spans")) == expected


@pytest.mark.parametrize(
    ("filter_bytes", "n_stored"), [(1 << 16, 20), (8, 220)], ids=["roomy", "overfull"]
)
def test_multi_block_run_materializes_only_prefilter_candidates(
    spark, monkeypatch, filter_bytes, n_stored
):
    rng, candidate_counts = random.Random(7), []
    questions = [prose(rng, rng.choice([4, 30]), "xb") for _ in range(20)]
    items_df = create_df(spark, list(enumerate([*questions, None, "?"])), ITEMS_SCHEMA)
    contaminated_texts = [
        f"{prose(rng, 20)} {question.upper()}, {question} {prose(rng, 20)}"
        for question in questions
    ]
    docs_df = create_texts_df(
        spark,
        [*contaminated_texts, None, "", *(prose(rng, 60, "xb") for _ in range(200))],
    )

    def spy_suspects(*args):
        candidates_df = _suspects(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr("tieout.llm.decontamination._suspects", spy_suspects)
    monkeypatch.setattr("tieout.llm.decontamination._SUSPECT_BYTES_PER_TASK", 700)
    multi_block_rows = (
        decontaminate(docs_df, items_df, block_bytes=2500, filter_bytes=filter_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        multi_block_rows == decontaminate(docs_df, items_df).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in multi_block_rows if row.contaminated] == list(
        range(20)
    )
    assert candidate_counts == [n_stored]
