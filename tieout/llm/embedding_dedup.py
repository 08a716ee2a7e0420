"""Cluster near-duplicate embeddings and keep one representative per cluster.

Spherical k-means partitions the vectors into cells, and vectors are compared only within a cell (Abbas et al.,
"SemDeDup", 2023). Each vector probes its few nearest cells, so pairs that straddle a cell boundary are still
compared; a pair that shares several cells is counted only in the lowest-numbered one.

Large cells are split into blocks, and each pair of blocks (a tile) is one matrix product in one task, so cells
need no size cap and do not have to fit in memory. Tasks return link counts and a spanning forest, never the pairs.

Identical vectors are deduplicated before comparison. By the triangle inequality, all vectors within half the
threshold angle of a centroid are linked, so links within such a dense cluster (a ``crowd``) are counted without
pairwise comparison when the cluster is large.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.components import digest, with_component_id
from tieout.llm.scratch import keeps_only_result, materialize
from tieout.llm.sphere_cells import CellConfig, to_matrix, batch_slices, assign_cells
from tieout.operators.graph import connected_components
from tieout.operators.joins import broadcast_if_small, lookup_join


def _assign_tiles(assigned_df: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each vector per cell and per block it is compared with; ``low`` and ``high`` are the two block ids.

    Each dense cluster gets its own blocks, in the range ``[first, stop)``, which are not compared with each other.
    """
    probes_df = assigned_df.selectExpr("*", "explode(cells) AS cell")
    block_ranges_df = (
        probes_df.groupBy("cell", "crowd")
        .agg(*named_columns(blocks=f"ceil(count(*) / {block_vectors})"))
        .selectExpr("*", "sum(blocks) OVER (PARTITION BY cell ORDER BY crowd) AS stop")
        .selectExpr(
            "*",
            "stop - blocks AS first",
            "sum(blocks) OVER (PARTITION BY cell) AS all_blocks",
        )
        .selectExpr("*", "IF(crowd < 0, 0, blocks) AS skipped")
        .filter("skipped < all_blocks")
    )
    return (
        probes_df.join(
            broadcast_if_small(materialize(block_ranges_df)), ["cell", "crowd"]
        )
        .selectExpr("*", "explode(sequence(0, all_blocks - skipped - 1)) AS turn")
        .select(
            *("node", "copies", "embedding", "cells", "cell"),
            *named_columns(
                block="first + pmod(digest.high, blocks)",
                other="IF(turn < first, turn, turn + skipped)",
                length="size(embedding)",
                low="least(block, other)",
                high="greatest(block, other)",
            ),
        )
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges ``(left, right)`` to the union-find ``roots`` and return each vertex's minimum reachable vertex."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and tile-local component root (``leader``) of each vector with a link in the tile."""
    cell, dimension, low, high = (
        tile[name][0].as_py() for name in ("cell", "length", "low", "high")
    )
    node_ids, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = to_matrix(tile["embedding"].combine_chunks(), dimension)
    norms = np.linalg.norm(vectors, axis=1)
    probed_cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(node_ids), -1)
    row_indices = np.flatnonzero(block_ids == low)
    col_indices = np.flatnonzero(block_ids == high)
    n_links = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    for batch in batch_slices(len(row_indices)):
        left = row_indices[batch]
        right = col_indices[batch.start if low == high else 0 :]
        adjacency = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        adjacency &= (left[:, None] < right) | (low != high)
        left_has_link = adjacency.any(axis=1)
        right_has_link = adjacency.any(axis=0)
        left = left[left_has_link]
        right = right[right_has_link]
        adjacency = adjacency[left_has_link][:, right_has_link]
        for lower_cell in np.unique(probed_cells[left][probed_cells[left] < cell]):
            adjacency[(probed_cells[left] == lower_cell).any(axis=1)] &= (
                probed_cells[right] != lower_cell
            ).all(axis=1)
        n_links[left] += adjacency @ copy_counts[right]
        n_links[right] += copy_counts[left] @ adjacency
        merge_edges = np.nonzero(adjacency & (roots[left, None] != roots[right]))
        roots = _merge_components(roots, left[merge_edges[0]], right[merge_edges[1]])
    return pa.table(
        {"node": node_ids, "n_links": n_links, "leader": node_ids[roots]}
    ).filter(n_links > 0)


def _find_similarity_edges(
    points_df: DataFrame, threshold: float, cells: CellConfig
) -> DataFrame:
    """Return ``(node, n_links, leader)`` rows that count each link once and preserve the graph's connectivity."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    assigned_df = materialize(assign_cells(points_df, threshold, cells))
    dense_clusters_df = (
        assigned_df.groupBy("crowd")
        .agg(
            *named_columns(
                n_points="count(*)", n_rows="sum(copies)", leader="min(node)"
            )
        )
        .filter(f"crowd >= 0 AND n_points > {cells.vectors_per_cell}")
    )
    assigned_df = assigned_df.join(
        broadcast_if_small(materialize(dense_clusters_df)), "crowd", "left"
    )
    dense_links_df = assigned_df.filter("leader IS NOT NULL").selectExpr(
        "node", "n_rows - copies AS n_links", "leader"
    )
    tiles_df = _assign_tiles(
        assigned_df.withColumn("crowd", F.expr("IF(leader IS NULL, -1, crowd)")),
        cells.block_vectors,
    )
    return (
        tiles_df.groupBy("cell", "length", "low", "high")
        .applyInArrow(compare, dense_links_df.schema)
        .union(dense_links_df)
    )


@keeps_only_result
def group_embeddings(
    vectors: DataFrame, threshold: float = 0.9, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Cluster ``vectors`` by linking rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether that is the row's own id).

    Similarity is computed in double precision, and there are no false positives. A link is missed only if the two
    vectors share no cell, which cannot happen when there are no more cells than probes. Enough cells are probed for
    a recall of about ``cells.recall`` at the threshold, and recall is higher for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different lengths are never linked. Duplicate rows are linked like any identical vectors. A null id becomes the
    component id only if the component has no other id. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf')) IS TRUE"
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        F.when(F.expr(is_valid), digest("embedding")).alias("digest"),
    )
    points_df = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*named_columns(embedding="first(embedding)", copies="count(*)"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    links_df = materialize(_find_similarity_edges(points_df, threshold, cells))
    components_df = connected_components(
        links_df.filter("node != leader").selectExpr("node", "leader AS neighbour")
    )

    degrees_df = points_df.join(
        links_df.groupBy("node").agg(*named_columns(n="sum(n_links)")), "node", "left"
    )
    degrees_df = degrees_df.selectExpr(
        "digest", "node", "copies - 1 + coalesce(n, 0) AS n_links"
    )
    valid_df = with_component_id(
        lookup_join(hashed_df.drop("embedding"), degrees_df, "digest", how="inner"),
        components_df,
        "vec_id",
    )
    invalid_df = hashed_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_df.select(*invalid_df.columns)
        .union(invalid_df)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
