"""Partition the unit sphere into cells with spherical k-means and assign each vector to its nearest cells.

Each k-means run is fitted on a bounded sample, so it produces a bounded number of cells. If a corpus needs more,
each oversized cell is split by its own k-means run on the executors, and vectors are reassigned to the nearest
subcells of their previous cells. The cell count therefore scales with the corpus while cell size stays constant.

More cells mean more boundaries that can separate similar vectors. The probe count (cells per vector) is therefore
increased until enough calibration pairs, generated from the corpus at exactly the similarity threshold, share a cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import to_struct_array, with_struct_fields
from tieout.llm.scratch import materialize
from tieout.llm.words import positions_within_runs, mix64
from tieout.operators.joins import lookup_join

_ROW_BATCH_SIZE = 256
_SAMPLES_PER_CENTROID = 8
# Enough pairs to estimate a recall of 0.95 with a standard error of 0.005.
_NUM_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class CellConfig:
    """Configuration for partitioning the unit sphere into cells.

    There is about one cell per ``vectors_per_cell`` distinct vectors. Each k-means run samples up to roughly
    ``fit_vectors`` vectors and produces at most one cell per eight samples. Every vector is then assigned to
    ``probes`` cells, or more if needed to reach the target ``recall`` for pairs at the similarity threshold.
    Tasks process vectors in blocks of about ``block_vectors``.
    """

    vectors_per_cell: int = 400
    probes: int = 5
    fit_vectors: int = 32_768
    iterations: int = 10
    block_vectors: int = 4096
    recall: float = 0.95

    def __post_init__(self):
        if (
            min(self.vectors_per_cell, self.probes, self.block_vectors) < 1
            or self.fan_out < 2
        ):
            raise ValueError(
                f"all sizes must be positive, and fit_vectors {2 * _SAMPLES_PER_CENTROID} at least"
            )
        if not 0 <= self.recall <= 1:
            raise ValueError("recall must be from 0 to 1")

    @property
    def fan_out(self) -> int:
        """Maximum number of cells produced by one k-means run."""
        return self.fit_vectors // _SAMPLES_PER_CENTROID


def batch_slices(n_rows: int) -> Iterator[slice]:
    """Yield row slices that keep matrix products against a full block small."""
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, n_rows, _ROW_BATCH_SIZE)
    )


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or folding each row to ``dim`` columns. Each row is
    scaled by a power of two, which is exact and prevents its norm from overflowing."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
    )[1]
    flat_indices = rows * dim + positions_within_runs(lengths) % dim
    return np.bincount(
        flat_indices, np.ldexp(values, -exponents[rows]), len(lengths) * dim
    ).reshape(-1, dim)


def _unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = to_matrix(vectors, dim)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-100)


def _fit_spherical_kmeans(
    sample_table: pa.Table, n_points: int, threshold: float, config: CellConfig
) -> np.ndarray:
    """Fit centroids to a sample of the ``n_points`` vectors using Lloyd's algorithm with cosine similarity.

    Near-duplicates of earlier centroids are dropped. Otherwise a large cluster of near-duplicate vectors could
    be split across more cells than each vector probes.
    """
    vectors = sample_table.sort_by("high")["embedding"].combine_chunks()
    sample = _unit_vectors(vectors, int(np.median(pc.list_value_length(vectors))))
    centroids = sample[
        : max(
            min(
                n_points // config.vectors_per_cell,
                len(sample) // _SAMPLES_PER_CENTROID,
            ),
            1,
        )
    ]
    for _ in range(config.iterations):
        nearest = np.concatenate(
            [
                (sample[rows] @ centroids.T).argmax(axis=1)
                for rows in batch_slices(len(sample))
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    duplicate_masks = (
        np.tril(centroids[rows] @ centroids.T >= threshold, rows.start - 1)
        for rows in batch_slices(len(centroids))
    )
    return centroids[~np.concatenate([mask.any(axis=1) for mask in duplicate_masks])]


def _nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each vector's nearest centroids, unsorted."""
    cosines = _unit_vectors(vectors, centroids.shape[1]) @ centroids.T
    probes = min(probes, len(centroids))
    nearest = np.argpartition(cosines, -probes)[:, -probes:]
    return nearest, np.take_along_axis(cosines, nearest, axis=1)


def _place(
    points: DataFrame, centroids: np.ndarray, threshold: float, probes: int
) -> DataFrame:
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)
    half_angle_cosine = ((1 + threshold) / 2) ** 0.5 + 1e-9

    def assign_batch(vectors: pa.Array) -> pa.Array:
        nearest, cosines = _nearest_centroids(vectors, centroids_bc.value, probes)
        has_same_dim = (
            pc.list_value_length(vectors).to_numpy() == centroids_bc.value.shape[1]
        )
        primary_cell = nearest[np.arange(len(vectors)), cosines.argmax(axis=1)]
        clique_id = np.where(
            has_same_dim & (cosines.max(axis=1) >= half_angle_cosine), primary_cell, -1
        )
        return to_struct_array(
            cells=list(nearest), cosines=list(cosines), crowd=clique_id
        )

    @F.arrow_udf("cells array<long>, cosines array<double>, crowd long")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [assign_batch(vectors[rows]) for rows in batch_slices(len(vectors))]
        )

    return with_struct_fields(points, nearest_cells("embedding"))


def _split_cells(
    assigned: DataFrame, threshold: float, config: CellConfig
) -> DataFrame:
    """Fit subcell ``centroids`` for each ``cell`` that is nearest to at least twice the target number of vectors."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        centroids = _fit_spherical_kmeans(
            sample, sample["residents"][0].as_py(), threshold, config
        )
        return pa.table({"cell": sample["cell"][:1], "centroids": [list(centroids)]})

    primary_cell_expr = "array_max(arrays_zip(cosines, cells)).cells AS cell"
    members = materialize(
        assigned.selectExpr("digest.*", "embedding", primary_cell_expr)
    )
    cell_sizes = members.groupBy("cell").agg(*named_columns(residents="count(*)"))
    oversized = materialize(
        cell_sizes.filter(f"residents >= {2 * config.vectors_per_cell}")
    )
    sampled = lookup_join(members, oversized, "cell", how="inner").filter(
        f"pmod(low, residents) < {config.fit_vectors}"
    )
    return materialize(
        sampled.groupBy("cell").applyInArrow(
            fit_cell, "cell long, centroids array<array<double>>"
        )
    )


def _assign_subcells(
    assigned: DataFrame, subcells: DataFrame, probes: int, block_vectors: int
) -> DataFrame:
    """Reassign each vector to the nearest subcells of its cells. Cells of any size are processed in blocks."""

    def reassign_block(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(block) or not len(centroid_table):
            return block.select(["node", "cell", "cosine"])
        centroid_list = centroid_table["centroids"][0].values
        centroids = centroid_list.flatten().to_numpy().reshape(len(centroid_list), -1)
        subcell_ids = mix64(
            ~centroid_table["cell"].to_numpy().view(np.uint64)
        ) + np.arange(len(centroid_list), dtype=np.uint64)
        results = []
        for rows in batch_slices(len(block)):
            nearest, cosines = _nearest_centroids(
                block["embedding"][rows].combine_chunks(), centroids, probes
            )
            nodes = np.repeat(block["node"][rows].to_numpy(), nearest.shape[1])
            cell_ids = subcell_ids[nearest.ravel()]
            results.append(
                pa.table(
                    {
                        "node": nodes,
                        "cell": cell_ids.view(np.int64),
                        "cosine": cosines.ravel(),
                    }
                )
            )
        return pa.concat_tables(results)

    assignments = assigned.selectExpr(
        "node", "embedding", "inline(arrays_zip(cells, cosines)) AS (cell, cosine)"
    )
    block_counts = assignments.groupBy("cell").agg(
        *named_columns(blocks=f"ceil(count(*) / {block_vectors})")
    )
    split_cells = materialize(block_counts.join(subcells, "cell", "left_semi"))
    salted = lookup_join(assignments, split_cells, "cell", how="inner").selectExpr(
        "*", "pmod(xxhash64(node), blocks) AS block"
    )
    block_centroids = subcells.join(split_cells, "cell").selectExpr(
        "cell", "explode(sequence(0, blocks - 1)) AS block", "centroids"
    )
    candidates = (
        salted.groupBy("cell", "block")
        .cogroup(block_centroids.groupBy("cell", "block"))
        .applyInArrow(reassign_block, "node long, cell long, cosine double")
        .union(
            lookup_join(assignments, split_cells, "cell", how="left_anti").select(
                "node", "cell", "cosine"
            )
        )
        .groupBy("node")
        .agg(
            *named_columns(
                choices="sort_array(collect_list(struct(cosine, cell)), false)"
            )
        )
    )
    top_k = F.expr(f"slice(choices, 1, {probes})")
    return (
        assigned.join(candidates, "node")
        .withColumns({"cells": top_k["cell"], "cosines": top_k["cosine"]})
        .drop("choices")
    )


def _make_calibration_pairs(sample: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Pair each sampled vector with a copy rotated to cosine similarity ``threshold``, under the same ``pair`` id.

    The copy is rotated toward the vector's nearest neighbour in the sample. A random direction could leave the
    low-dimensional subspace that the corpus occupies and so cross no cell boundary.
    """
    originals = _unit_vectors(sample.sort_by("high")["embedding"].combine_chunks(), dim)
    rotated = threshold * originals
    for rows in batch_slices(len(originals)):
        cosines = originals[rows] @ originals.T
        neighbours = originals[
            np.where(cosines < 1 - 1e-12, cosines, -2).argmax(axis=1)
        ]
        tangents = (
            neighbours
            - (neighbours * originals[rows]).sum(axis=1, keepdims=True)
            * originals[rows]
        )
        rotated[rows] += (
            (1 - threshold**2) ** 0.5
            * tangents
            / np.linalg.norm(tangents, axis=1, keepdims=True).clip(1e-9)
        )
    nodes = np.arange(2 * len(originals))
    return pa.table(
        {
            "node": nodes,
            "pair": nodes % len(originals),
            "embedding": [*originals, *rotated],
        }
    )


def _estimate_recall(assigned_pairs: DataFrame) -> float:
    """Return the fraction of calibration pairs that share at least one cell."""
    overlaps = assigned_pairs.groupBy("pair").agg(
        *named_columns(meet="arrays_overlap(min(cells), max(cells))")
    )
    return overlaps.selectExpr("avg(INT(meet))").first()[0]


def assign_cells(points: DataFrame, threshold: float, config: CellConfig) -> DataFrame:
    """Assign each distinct vector (``node``, ``digest``, ``embedding``) to the same number of nearest ``cells``.

    The probe count is unbounded: in the worst case all cells are probed, so every pair shares a cell.

    For a vector within half the threshold angle of a top-level centroid, ``crowd`` is that centroid's index;
    otherwise it is -1. Sampling is based on the digests, so reruns produce the same cells.
    """
    n_points, probes, levels = points.count(), config.probes, []
    if not n_points:
        return _place(points, np.ones((1, 1)), threshold, probes).drop("cosines")

    def collect_sample(field: str, size: int) -> pa.Table:
        return (
            points.filter(f"pmod(digest.{field}, {n_points}) < {size}")
            .select("digest.high", "embedding")
            .toArrow()
        )

    def assign_leaf_cells(vectors: DataFrame, probes: int) -> DataFrame:
        vectors = _place(vectors, centroids, threshold, probes)
        for subcells in levels:
            vectors = _assign_subcells(
                materialize(vectors), subcells, probes, config.block_vectors
            )
        return vectors

    centroids = _fit_spherical_kmeans(
        collect_sample("low", config.fit_vectors), n_points, threshold, config
    )
    while 2 * config.fan_out ** (len(levels) + 1) * config.vectors_per_cell <= n_points:
        levels.append(
            _split_cells(assign_leaf_cells(points, probes), threshold, config)
        )
    pairs = _make_calibration_pairs(
        collect_sample("high", _NUM_CALIBRATION_PAIRS), centroids.shape[1], threshold
    )
    calibration_df = points.sparkSession.createDataFrame(pairs)
    while _estimate_recall(assign_leaf_cells(calibration_df, probes)) < config.recall:
        probes = ceil(1.5 * probes)
    return assign_leaf_cells(points, probes).drop("cosines")
