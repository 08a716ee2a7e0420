"""Tests for the corpus pipeline. The corpus and benchmark item are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    prose,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_arrow_table, collect_dicts, create_df
from tieout.llm.scratch import materialize

QUESTION = prose(random.Random(0), 25)


def write_corpus(data_dir, documents):
    pq.write_table(
        create_arrow_table(documents, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table([(1, QUESTION)], "item_id BIGINT, text STRING"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: prose(rng, 80, ("xa", "xb")[doc_id % 2]) for doc_id in range(60)}
    texts |= {None: prose(rng, 80), 60: prose(rng, 5000)}
    clean_ids = set(texts)
    unknown_language = {100: None, 101: "", 102: "12 34", 103: prose(rng, 80, "xc")}
    duplicates = {110: texts[0], 111: f"{texts[1]} more", 112: texts[2].upper()}
    contaminated = {120: f"{prose(rng, 40)} {QUESTION}"}
    rows = [
        (
            doc_id,
            text,
            ("xa", "xb")[doc_id % 2] if doc_id in range(50) else None,
            ("web", "books", None)[n % 3],
            None,
        )
        for n, (doc_id, text) in enumerate(
            (texts | unknown_language | duplicates | contaminated).items()
        )
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        "score",
        "doc",
        "contaminated",
        "epoch",
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_dicts(docs))
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs
    assert {row["doc_id"] for row in language_filtered} == clean_ids | set(
        duplicates
    ) | set(contaminated)
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        clean_ids | set(contaminated)
    )
    assert {row["doc_id"]: row["text"] for row in decontaminated} == texts
    n_words = sum(len(split_words(text)) for text in texts.values())
    assert (
        abs(sum(len(split_words(row["text"])) for row in mixed) - 1.5 * n_words) <= 1.5
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["epoch"] == "clash" for row in mixed
    )

    sharded = collect_dicts(corpus_pipeline.cut_into_shards(spark, docs, data_dir))
    assert Counter((row["doc_id"], row["text"]) for row in sharded) == Counter(
        (r["doc_id"], r["text"]) for r in mixed
    )
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(mixed)


def test_drops_unknown_language_in_same_script_and_keeps_short_known_texts(
    spark, data_root
):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    docs = docs.selectExpr(
        "text", "nullif(lang, 'de') AS lang", "length(text) < 100 AS is_short"
    )
    before, after = (
        Counter((row["lang"] is not None, row["is_short"]) for row in collect_dicts(df))
        for df in (docs, corpus_pipeline.keep_known_languages(spark, docs, ""))
    )
    assert after[False, False] < 0.03 * before[False, False]
    assert (
        after[True, False] == before[True, False]
        and after[True, True] == before[True, True] > 0
    )


def test_keeps_all_documents_with_one_short_labeled_example_per_language(
    spark, data_root
):
    rows = sorted(
        read_sample_table(data_root / "sf0.01", "documents"),
        key=lambda row: -len(row["text"]),
    )
    shortest_id_by_lang = {
        row["lang"]: row["doc_id"] for row in rows if len(row["text"]) > 40
    }
    docs = [
        row if row["doc_id"] in shortest_id_by_lang.values() else row | {"lang": None}
        for row in rows
    ]
    assert corpus_pipeline.keep_known_languages(
        spark, create_df(spark, docs, DOCUMENTS_SCHEMA), ""
    ).count() == len(rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 4, 4, None]),
        ("source_mixing", [3, 4, None]),
        ("sharding", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rng = random.Random(2)
    texts = [
        (1, None),
        (2, ""),
        (3, f"{prose(rng, 150_000)} {QUESTION}"),
        *[(4, prose(rng, 30))] * 2,
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*texts, (None, prose(rng, 30)))
    ]
    conflicting_columns = (
        "doc",
        "score",
        "lang_pred",
        "key",
        "n_hit",
        "taken",
        "size",
        "shard",
        "slot",
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), *conflicting_columns
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, []))
    result_rows = collect_dicts(result)
    collection_type = set if name == "source_mixing" else Counter
    assert collection_type(row["doc_id"] for row in result_rows) == collection_type(
        kept
    )
    assert sorted(result.columns) == sorted(docs.columns)
    overwritten_columns = {
        column
        for column in conflicting_columns
        for row in result_rows
        if row[column] != "clash"
    }
    assert overwritten_columns == (
        {"size", "shard", "slot"} if name == "sharding" else set()
    )


def test_keeps_texts_containing_letters_when_no_language_labels_exist(spark):
    docs = create_df(
        spark,
        [(1, "word", None, None, None), (2, "12", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row["doc_id"]
        for row in collect_dicts(corpus_pipeline.keep_known_languages(spark, docs, ""))
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert shards.count() == 0 and {"doc_id", "text", "shard", "slot"} <= set(
        shards.columns
    )
