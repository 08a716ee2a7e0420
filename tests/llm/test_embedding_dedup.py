from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import reference_component_ids, with_conflicting_columns
from tests.support import bag, collect_by_key
from tieout.llm import queries
from tieout.llm.components import digest
from tieout.llm.embedding_dedup import group_embeddings
from tieout.llm.sphere_cells import CellConfig, assign_cells


def create_vectors_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_groups_match_brute_force_when_all_cells_are_probed(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(150, 24)))
    chain = [originals[0]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.93))
    cluster = rotate_to_cosine(rng, np.tile(originals[1], (120, 1)), 0.95)
    borderline = [
        rotate_to_cosine(rng, originals[2:12], cosine)
        for cosine in (0.9 + 1e-9, 0.9 - 1e-9)
    ]
    vectors = np.vstack(
        [
            originals,
            chain,
            cluster,
            *borderline,
            np.tile(cluster[0], (30, 1)),
            7 * originals[20:25],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            component_ids,
            np.equal(ids, component_ids).tolist(),
        )
    )
    config = CellConfig(vectors_per_cell=80, probes=4, block_vectors=64)
    assert (
        bag(
            group_embeddings(
                create_vectors_df(spark, ids, vectors.tolist()), cells=config
            )
        )
        == expected
    )


def test_recall_near_threshold_is_high_with_many_cells(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(rng, originals, 0.901)])
    grouped_df = group_embeddings(
        create_vectors_df(spark, range(4000), vectors.tolist()),
        cells=CellConfig(vectors_per_cell=16),
    )
    actual = collect_by_key(grouped_df, "vec_id", "n_links")
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert all(actual[vec_id] <= n_links for vec_id, n_links in enumerate(expected))
    assert sum(actual.values()) >= 0.95 * expected.sum()


def test_cell_size_stays_bounded_when_sample_is_too_small_to_fit_all_cells(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 16))
    points_df = create_vectors_df(
        spark, range(6000), vectors.tolist()
    ).withColumnRenamed("vec_id", "node")
    config = CellConfig(vectors_per_cell=30, fit_vectors=160, block_vectors=500)
    cells_by_node = collect_by_key(
        assign_cells(points_df.withColumn("digest", digest("embedding")), 0.9, config),
        "node",
        "cells",
    )
    cell_sizes = Counter(
        cell for node_cells in cells_by_node.values() for cell in node_cells
    )
    assert len(cells_by_node) == 6000 and {
        len(set(node_cells)) for node_cells in cells_by_node.values()
    } == {config.probes}
    assert len(cell_sizes) > 8 * config.fan_out
    assert max(cell_sizes.values()) < 3 * config.probes * config.vectors_per_cell


def test_splitting_cells_preserves_recall_and_dense_clusters(spark):
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.normal(size=(2001, 64)))
    cluster = rotate_to_cosine(rng, np.tile(originals[-1], (1000, 1)), 0.99)
    vectors = np.vstack(
        [originals[:-1], rotate_to_cosine(rng, originals[:-1], 0.901), cluster]
    )
    config = CellConfig(vectors_per_cell=16, fit_vectors=256, block_vectors=400)
    grouped_df = group_embeddings(
        create_vectors_df(spark, range(5000), vectors.tolist()), cells=config
    )
    actual = np.array(
        [
            n_links
            for _, n_links in sorted(
                collect_by_key(grouped_df, "vec_id", "n_links").items()
            )
        ]
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and (actual[4000:] == expected[4000:]).all()
    assert actual[:4000].sum() >= 0.95 * expected[:4000].sum()


def test_probes_more_cells_when_initial_probes_would_miss_links(spark):
    rng = np.random.default_rng(6)
    originals = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.pad(
        np.vstack([originals, rotate_to_cosine(rng, originals, 0.751)]),
        [(0, 0), (0, 64)],
    )
    config = CellConfig(vectors_per_cell=8, probes=3, fit_vectors=256)
    grouped_df = group_embeddings(
        create_vectors_df(spark, range(3000), vectors.tolist()), 0.75, config
    )
    actual = np.array(
        [
            n_links
            for _, n_links in sorted(
                collect_by_key(grouped_df, "vec_id", "n_links").items()
            )
        ]
    )
    expected = (vectors @ vectors.T >= 0.75).sum(axis=1) - 1
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.93


def test_finds_all_links_in_and_around_near_duplicate_clusters(spark):
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.normal(size=(600, 32)))
    cluster_specs = [(0, 500, 0.99), (0, 100, 0.96), (1, 300, 0.995)]
    vectors = np.vstack(
        [
            originals,
            *(
                rotate_to_cosine(rng, np.tile(originals[i], (n, 1)), cosine)
                for i, n, cosine in cluster_specs
            ),
        ]
    )
    config = CellConfig(vectors_per_cell=20, block_vectors=128)
    grouped_df = group_embeddings(
        create_vectors_df(spark, range(len(vectors)), vectors.tolist()), cells=config
    )
    assert collect_by_key(grouped_df, "vec_id", "n_links") == dict(
        enumerate((vectors @ vectors.T >= 0.9).sum(axis=1) - 1)
    )
    assert grouped_df.filter("kept").count() == len(originals)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0]),
        (21, [1e-300, 0]),
        (None, [1, 0]),
        (22, [1, 0, 0]),
    ]
    rows += [(23, [0, 1]), (23, [0, 1]), (24, [1, 0, 0, 0]), (25, [9, 3, 3, 1])]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, *zip(*rows)), "digest", "node", "kept", "x"
    )
    assert bag(group_embeddings(vectors_df)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (22, 0, 22, True),
        ]
        + [(23, 1, 23, True), (23, 1, 23, True), (24, 1, 24, True), (25, 1, 24, False)]
    )


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    assert group_embeddings(create_vectors_df(spark, [], [])).count() == 0
    with pytest.raises(ValueError):
        group_embeddings(create_vectors_df(spark, [], []), threshold=90)


def test_returns_one_row_per_sample_vector(spark, sample_dir):
    grouped_df = queries.embedding_dedup(spark, sample_dir)
    assert grouped_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert bag(grouped_df.select("vec_id")) == bag(
        queries.read_table(spark, sample_dir, "embeddings").select("vec_id")
    )
