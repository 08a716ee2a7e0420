"""Exact BM25 ranking of all documents for each query item, using integer scores.

A document's score depends only on its frequencies of the query terms (its bag of words, or *bag*) and its length
normalization factor ``m``. Documents with the same bag and ``m`` form an equivalence class: they are grouped by
hash, and the bags are also compared to rule out collisions. Each class is scored once within its partition, and
only each task's top classes are shuffled. The overall top classes are then expanded to their documents in ID order.

Items are processed in blocks of bounded size, with one scan of the texts per block. Texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import (
    iter_chunks,
    to_list_array,
    chunked_udf,
    to_struct_array,
    sanitize_text,
)
from tieout.llm.scratch import keeps_only_result, materialize
from tieout.llm.words import ALPHANUMERIC, TokenizedTexts, positions_within_runs
from tieout.operators.joins import broadcast_if_small, union_all
from tieout.operators.ordering import with_running_total

# A bag is serialized as packed (term, tf) entries, sorted by term.
_BAG_ENTRY_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])
_DOC_CLASS_COLUMNS = ["digest", "m", "bag"]
# Number of terms scored by dense matrix multiplication, chosen as those matching the most document-item pairs.
_NUM_COMMON_TERMS = 128
_SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths and ``b`` in hundredths.

    Let ``N`` be the number of documents with at least one term, ``L`` their total length in terms, ``df`` a term's
    document frequency, and ``tf`` its frequency in a document of length ``n``. The term's IDF weight is
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, the document's length normalization factor is
    ``m = 100 - b + b n N // L``, and the term contributes ``w (10^9 tf // (1000 tf + k1 m))`` to the score.
    """

    k1_tenths: int = 12
    b_hundredths: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Return the distinct ``terms``, a unique ``item`` number and a ``block`` for each ``item_id`` that has terms."""

    @chunked_udf("array<binary>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return to_list_array(words.spelled(), words.owners, len(texts))

    exploded_df = items.select(
        "item_id", extract_terms(sanitize_text()).alias("terms")
    ).selectExpr("*", "explode(terms) AS term")
    item_terms_df = materialize(
        exploded_df.groupBy("item_id").agg(*named_columns(terms="collect_set(term)"))
    )
    offsets_df = with_running_total(
        item_terms_df,
        "aggregate(terms, 0L, (n, term) -> n + length(term) + 4)",
        ["item_id"],
    )
    return materialize(
        offsets_df.select(
            "item_id",
            "terms",
            *named_columns(item="running_total", block=f"item DIV {block_bytes}"),
        )
    )


def _build_bags_of_words(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each document's total term count ``n`` and its ``bag`` of in-vocabulary terms."""

    @chunked_udf("n long, bag binary")
    def encode_bags(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        term_ids = (
            pc.index_in(words.spelled(), vocabulary.value).fill_null(-1).to_numpy()
        )
        doc_term_keys, counts = np.unique(
            (words.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        entries = np.rec.fromarrays(
            (doc_term_keys & 0xFFFFFFFF, counts), dtype=_BAG_ENTRY_DTYPE
        )
        offsets = (
            np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
            * _BAG_ENTRY_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        return to_struct_array(
            n=words.counts, bag=pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        )

    return docs.select(
        F.col("doc_id").cast("long"), encode_bags(sanitize_text()).alias("found")
    ).select("doc_id", "found.*")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode bags into parallel arrays of bag index, term ID and term frequency."""
    entries = np.frombuffer(b"".join(bags.to_pylist()), _BAG_ENTRY_DTYPE)
    bag_indices = np.repeat(
        np.arange(len(bags)),
        pc.binary_length(bags).to_numpy() // _BAG_ENTRY_DTYPE.itemsize,
    )
    return bag_indices, entries["term"].astype(np.int64), entries["tf"].astype(np.int64)


def _document_frequencies(classes: DataFrame, n_terms: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            bag_indices, term_ids, _ = _entries(batch["bag"])
            np.add.at(counts, term_ids, batch["n_members"].to_numpy()[bag_indices])
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts_df = classes.select("bag", "n_members").mapInArrow(
        count_partition, "term long, df long"
    )
    totals = (
        partial_counts_df.groupBy("term").agg(*named_columns(df="sum(df)")).toArrow()
    )
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["df"].to_numpy()
    return doc_freqs


class _Scorer:
    """Scores bags against a block of query items, where item ``items[i]`` contains term ``terms[i]``."""

    def __init__(
        self,
        items: np.ndarray,
        terms: np.ndarray,
        doc_freqs: np.ndarray,
        n_docs: int,
        bm25: Bm25,
    ):
        self.n_items = int(items.max()) + 1
        self.k1 = bm25.k1_tenths
        self.weights = np.floor(
            1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)
        common_terms = np.argsort(-np.bincount(terms) * doc_freqs)[:_NUM_COMMON_TERMS]
        self.columns = np.full(len(doc_freqs), -1)
        self.columns[common_terms] = np.arange(len(common_terms))
        is_common = self.columns[terms] >= 0
        self.asks_common = np.zeros((len(common_terms), self.n_items))
        self.asks_common[self.columns[terms[is_common]], items[is_common]] = 1
        self.n_askers = np.bincount(terms[~is_common], minlength=len(doc_freqs))
        self.first_asker = np.cumsum(self.n_askers) - self.n_askers
        self.askers = items[~is_common][np.argsort(terms[~is_common])]

    def scores(self, bags: pa.Array, m: np.ndarray) -> np.ndarray:
        """Return a bag-by-item score matrix. The matrix product stays well below 2^53, so it is exact in float64."""
        bag_indices, term_ids, tf = _entries(bags)
        term_scores = self.weights[term_ids] * (
            10**9 * tf // (1000 * tf + self.k1 * m[bag_indices])
        )
        common_scores = np.zeros((len(bags), len(self.asks_common) + 1))
        common_scores[bag_indices, self.columns[term_ids]] = term_scores
        scores = (common_scores[:, :-1] @ self.asks_common).astype(np.int64)
        fanouts = self.n_askers[term_ids]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(fanouts) // _SCORE_BATCH_SIZE)) + 1
        )
        for chunk in np.split(np.arange(len(term_ids)), split_points):
            entry_indices = np.repeat(chunk, fanouts[chunk])
            item_indices = self.askers[
                self.first_asker[term_ids[entry_indices]]
                + positions_within_runs(fanouts[chunk])
            ]
            np.add.at(
                scores.ravel(),
                bag_indices[entry_indices] * self.n_items + item_indices,
                term_scores[entry_indices],
            )
        return scores


def _leading_classes(
    classes: DataFrame, block: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    """Return each partition's top ``k`` classes per item, ordered by descending score and then lowest document ID.

    Documents in any other class rank below the first document of each of these, so they cannot be in the top ``k``.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_numbers, *scorer_args = block.value
        scorer = _Scorer(*scorer_args, bm25)
        chunk_size = max(_SCORE_BATCH_SIZE // len(item_numbers), 1)
        top_k = np.zeros((4, 0), np.int64)
        thresholds = np.ones(len(item_numbers), np.int64)
        chunks = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["bag"])
        )
        for chunk in (
            chunk[start : start + chunk_size]
            for chunk in chunks
            for start in range(0, len(chunk), chunk_size)
        ):
            scores = scorer.scores(chunk["bag"], chunk["m"].to_numpy())
            row, item = np.nonzero(scores >= thresholds)
            candidates = (
                item,
                scores[row, item],
                chunk["first_id"].to_numpy()[row],
                chunk["class_no"].to_numpy()[row],
            )
            top_k = np.hstack((top_k, candidates))
            top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
            ranks = positions_within_runs(np.bincount(top_k[0]))
            thresholds[top_k[0, ranks == k - 1]] = top_k[1, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        yield pa.record_batch(
            [item_numbers[top_k[0]], *top_k[1:]],
            ["item", "score", "first_id", "class_no"],
        )

    classes_with_id_df = classes.filter("first_id IS NOT NULL").select(
        "class_no", "first_id", "m", "bag"
    )
    return classes_with_id_df.mapInArrow(
        score_partition, "item long, score long, first_id long, class_no long"
    )


def _top_k_per_group(df: DataFrame, k: int, partition_by: str, order: str) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark prunes most other rows before the shuffle."""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank"
    )
    return ranked_df.filter(f"rank <= {k}")


def _expand_classes_to_docs(
    top_classes_df: DataFrame, classes: DataFrame, members_df: DataFrame, k: int
) -> DataFrame:
    """Expand the top classes to their documents. Only the ``k`` lowest IDs in a class can be in an item's top ``k``."""
    multi_doc_df = classes.filter("n_members > 1").join(
        broadcast_if_small(top_classes_df.select("class_no")), "class_no", "semi"
    )
    class_keys_df = broadcast_if_small(
        materialize(multi_doc_df.select("class_no", *_DOC_CLASS_COLUMNS))
    )
    class_docs_df = (
        members_df.filter("doc_id IS NOT NULL")
        .join(class_keys_df, _DOC_CLASS_COLUMNS)
        .select("class_no", "doc_id")
    )
    expanded_df = top_classes_df.join(
        _top_k_per_group(class_docs_df, k, "class_no", "doc_id"), "class_no"
    ).select("item", "score", "doc_id")
    return expanded_df.union(
        top_classes_df.join(class_keys_df, "class_no", "anti").select(
            "item", "score", "first_id"
        )
    )


@keeps_only_result
def _search_block(docs: DataFrame, items: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    block = items.select("item", "terms").toArrow()
    query_terms = block["terms"].combine_chunks()
    encoded_terms = pc.dictionary_encode(query_terms.flatten())
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(encoded_terms.dictionary)
    bags_df = materialize(_build_bags_of_words(docs, vocabulary_bc))
    vocabulary_bc.destroy()

    n_docs, n_terms = bags_df.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    length_norm_expr = f"{100 - bm25.b_hundredths} + CAST(n AS DECIMAL(12)) * {bm25.b_hundredths * n_docs} DIV {n_terms}"
    members_df = bags_df.filter("length(bag) > 0").select(
        "doc_id", "bag", *named_columns(m=length_norm_expr, digest="xxhash64(m, bag)")
    )
    classes = members_df.groupBy(*_DOC_CLASS_COLUMNS).agg(
        *named_columns(n_members="count(*)", first_id="min(doc_id)")
    )
    classes = materialize(
        classes.withColumn("class_no", F.monotonically_increasing_id())
    )

    doc_freqs = _document_frequencies(classes, len(encoded_terms.dictionary))
    item_indices = pc.list_parent_indices(query_terms).to_numpy()
    # Broadcast only plain values, because this library's classes may not be importable on the executors.
    block_bc = sc.broadcast(
        (
            block["item"].to_numpy(),
            item_indices,
            encoded_terms.indices.to_numpy(),
            doc_freqs,
            n_docs,
        )
    )
    top_classes_df = materialize(
        _top_k_per_group(
            _leading_classes(classes, block_bc, bm25, k),
            k,
            "item",
            "score DESC, first_id",
        ).drop("rank")
    )
    block_bc.destroy()
    return _top_k_per_group(
        _expand_classes_to_docs(top_classes_df, classes, members_df, k),
        k,
        "item",
        "score DESC, doc_id",
    )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` ``docs`` (``doc_id``, ``text``) for each query in ``items`` (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``. A term is a run of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Terms are deduplicated within each item.

    Texts are not truncated. Null or empty texts have no terms and never match. Rows with the same ``item_id``,
    including null, are merged into one item with the union of their terms. ``docs`` is not deduplicated, so a
    duplicate row takes two ranks. Documents with a null ID count toward the corpus statistics but are not returned.
    Extra columns are ignored, and empty input returns no rows.

    Args:
        block_bytes: Limits the broadcast size. The terms in a block exceed this limit by at most one item. Does not
            affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    items = _assign_item_blocks(items, block_bytes)
    empty_df = docs.sparkSession.range(0).selectExpr(
        "id AS item", "id AS score", "id AS doc_id", "1 AS rank"
    )
    blocks = [block for (block,) in items.select("block").distinct().collect()]
    ranked_df = union_all(
        [
            empty_df,
            *(
                _search_block(docs, items.filter(f"block = {block}"), k, bm25)
                for block in blocks
            ),
        ]
    )
    return ranked_df.join(items, "item").select("item_id", "rank", "doc_id", "score")
