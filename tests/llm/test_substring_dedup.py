import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    prose,
    read_sample_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.substring_dedup import SubstringDedupConfig, remove_duplicate_substrings

LINE = "ein Grüße line of six words"


def expected_duplicate_offsets(texts, line_words, run_words):
    """Return, for each text, the character offsets covered by a previously seen line or word n-gram."""
    seen, duplicate_offsets = set(), []
    for text in texts:
        words = list(re.finditer(r"\S+", text, re.ASCII))
        lines = {}
        for word in words:
            lines.setdefault(text.count("\n", 0, word.start()), []).append(word)
        segments = [line for line in lines.values() if len(line) >= line_words]
        segments += [
            words[i : i + run_words] for i in range(len(words) - run_words + 1)
        ]
        duplicate_offsets.append(set())
        for start, end in sorted(
            {(segment[0].start(), segment[-1].end()) for segment in segments}
        ):
            normalized = tuple(text[start:end].lower().split())
            if normalized in seen:
                duplicate_offsets[-1].update(range(start, end))
            seen.add(normalized)
    return duplicate_offsets


def get_removed_offsets(row):
    return {
        offset
        for span in row["removed_spans"]
        for offset in range(span["start"], span["end"])
    }


@pytest.mark.parametrize("run_words", [8, 2])
def test_removal_matches_brute_force_for_any_anchor_length(spark, run_words):
    rng = random.Random(1)
    phrases = [prose(rng, rng.randint(1, 14), "xb") for _ in range(40)]
    texts = [
        "".join(rng.choice(phrases) + rng.choice("\n  ") for _ in range(6))
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", [5, 1], k=40)) for _ in range(10)]
    expected = expected_duplicate_offsets(texts, line_words=3, run_words=8)
    for row in collect_dicts(
        remove_duplicate_substrings(
            create_texts_df(spark, texts), SubstringDedupConfig(3, 8, run_words)
        )
    ):
        expected_offsets = expected[row["doc_id"]]
        assert get_removed_offsets(row) == expected_offsets and row[
            "n_removed_chars"
        ] == len(expected_offsets)
        assert row["text"] == "".join(
            char
            for i, char in enumerate(texts[row["doc_id"]])
            if i not in expected_offsets
        )


def test_removes_duplicate_passage_mid_line_and_keeps_other_words(spark):
    rng = random.Random(2)
    passages = [prose(rng, 50, "xb") for _ in range(40)] + [prose(rng, 49, "xb")]
    texts = [
        f"{prose(rng, rng.randrange(40))} {passage} {prose(rng, 30)}"
        for passage in passages * 2
    ]
    for row in collect_dicts(
        remove_duplicate_substrings(create_texts_df(spark, texts))
    ):
        doc_id = row["doc_id"]
        original_id = row["doc_id"] - len(passages)
        if 0 <= original_id < 40:
            (span,) = row["removed_spans"]
            removed = texts[doc_id][span["start"] : span["end"]]
            assert removed == passages[original_id]
            assert span["is_passage"] and span["first_doc_id"] == original_id
        else:
            assert row["text"] == texts[doc_id]


def test_removes_duplicate_passage_at_text_boundaries_across_lines_and_within_document(
    spark,
):
    rng = random.Random(3)
    passage = prose(rng, 70, "xc")
    intra_doc_passage = prose(rng, 55, "xb")
    wrapped = passage.upper().replace(" ", "\n", 3)
    texts = [
        f"first {passage} end",
        f"{passage} tail",
        f"😀 {passage}",
        f"a {wrapped} b",
        f"c {intra_doc_passage} d {intra_doc_passage} e",
    ]
    cleaned = collect_by_key(
        remove_duplicate_substrings(create_texts_df(spark, texts)), "doc_id", "text"
    )
    assert cleaned == dict(
        enumerate([texts[0], " tail", "😀 ", "a  b", f"c {intra_doc_passage} d  e"])
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, f"Hi.\n{LINE}"), (3, f"Hi.\n{LINE}"), (None, LINE)]
    rows += [
        (4, "😀\n EIN GRÜßE\tline of  six words\r\nHi."),
        (5, "own line of five words\n" * 20_000),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA),
        "removed_spans",
        "_repeats",
        "document",
        "span",
    )
    cleaned = (
        remove_duplicate_substrings(docs)
        .filter("_repeats = 'clash'")
        .selectExpr("doc_id", r"trim(TRAILING '\n' FROM text)")
    )
    assert bag(cleaned) == Counter(
        [*rows[:4], (None, ""), (4, "😀\n \r"), (5, "own line of five words")]
    )
    assert remove_duplicate_substrings(docs.limit(0)).count() == 0


def test_removes_duplicate_lines_regardless_of_length(spark):
    # The notice and the other lines are synthetic test data.
    notice = "All rights reserved."
    cjk_line = "河水在夜里上涨，镇上的人都搬到了山上。"
    cases = [
        (f"{notice}\n{cjk_line}\nShare\nYes.",) * 2,
        (f"one\n{notice}\nShare", "one\n\n"),
        (f"two\n{cjk_line}\nShare\nYes.", "two\n\n\n"),
        ("So be\nit.",) * 2,
        ("So be\nit.", "\n"),
        ("again\nagain", "again\n"),
    ]
    texts, expected = zip(*cases)
    assert collect_by_key(
        remove_duplicate_substrings(create_texts_df(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_rank_column_determines_which_duplicate_is_kept(spark):
    docs = create_df(
        spark,
        [(1, LINE, None), (2, LINE, 7), (3, LINE, 5), (4, LINE, 5)],
        f"{TEXTS_SCHEMA}, age INT",
    )
    assert collect_by_key(
        remove_duplicate_substrings(docs, rank="age"), "doc_id", "text"
    ) == {1: "", 2: "", 3: LINE, 4: ""}


def test_sample_document_removals_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    texts = [doc["text"] for doc in docs]
    cleaned = {
        row["doc_id"]: row
        for row in collect_dicts(queries.substring_dedup(spark, sample_dir))
    }
    for doc, expected_offsets in zip(docs, expected_duplicate_offsets(texts, 1, 50)):
        assert get_removed_offsets(cleaned[doc["doc_id"]]) == expected_offsets
