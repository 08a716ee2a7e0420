"""Queries that run each corpus operator on its full input table with production parameters.

A query takes a Spark session and a directory containing ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark`` as ``<table>.parquet``. Models are evaluated on a held-out fold selected by the CRC-32 of ``doc_id``.
Rows with a null id belong to no fold; they are scored but excluded from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import decontaminate
from tieout.llm.embedding_dedup import group_embeddings
from tieout.llm.html_extraction import extract_main_text
from tieout.llm.jaccard_join import group_similar
from tieout.llm.language_id import identify_languages, fit_language_profiles
from tieout.llm.lexical_search import Bm25, search
from tieout.llm.lm_scoring import score_texts
from tieout.llm.mixing import MixConfig, plan_mix
from tieout.llm.prefix_trie import build_trie, with_ending_digests
from tieout.llm.scratch import materialize
from tieout.llm.sharding import assign_shards
from tieout.llm.substring_dedup import remove_duplicate_substrings
from tieout.llm.toxicity import score_toxicity, train_toxicity
from tieout.llm.warc import read_archives, resolve_revisits, write_archives
from tieout.session import configure
from tieout.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
N_SHARDS = 16
BM25_PARAMS = Bm25(k1_tenths=8, b_hundredths=90)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return configure(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page and return it with its length."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag offending sentences, training on two thirds of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def embedding_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its group, and whether it is the representative."""
    return group_embeddings(read_table(spark, corpus_dir, "embeddings"), threshold=0.9)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning the cleaned text and removed spans."""
    cleaned = remove_duplicate_substrings(read_table(spark, corpus_dir, "documents"))
    has_repeated_passage = (
        "exists(removed_spans, span -> span.is_passage) AS has_repeated_passage"
    )
    return cleaned.selectExpr(
        "doc_id", "text", "n_removed_chars", has_repeated_passage, "removed_spans"
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a byte-level language model and a word-level baseline, trained on 90% of the corpus."""
    scored = score_texts(
        read_table(spark, corpus_dir, "documents"), trains=~_is_held_out(10, 0)
    )
    return scored.select(
        "doc_id", _is_held_out(10, 0).alias("held_out"), *scored.columns[1:]
    )


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return group_similar(
        read_table(spark, corpus_dir, "documents"), width=3, threshold=0.9
    )


def source_mixing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_table(spark, corpus_dir, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, and add a checksum of its text.

    ``law`` is the metric the shards are balanced on. ``grown_shard`` is null because adding a shard may move every
    split point.
    """
    docs = read_table(spark, corpus_dir, "documents")
    docs_with_checksum = docs.selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs_with_checksum, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark 10-grams and a digest of the matching item ids."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items, max_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 1,000 bytes or more, and summarize the records read back.

    A revisit record reports the payload size and digest of the original response, identified by ``refers_to``.
    """
    archive_dir = new_scratch_path(spark)
    write_archives(
        read_table(spark, corpus_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records = read_archives(spark, archive_dir).selectExpr(
        "record_type",
        "record_id",
        "refers_to_id",
        "BIGINT(headers['page-id']) AS page_id",
        "BIGINT(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def shared_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversations' prefix trie with a digest of the conversation ids that end there."""
    return with_ending_digests(build_trie(turns, conv_ids)).selectExpr(
        "* EXCEPT (n_tokens)", "n_tokens"
    )


def lexical_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, k=10, bm25=BM25_PARAMS)
