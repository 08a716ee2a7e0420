"""Build a prefix trie of conversations to find shared prefixes and measure how much text a prefix cache would save.

Each conversation is encoded as a path of 128-bit turn digests, so no text is shuffled. The sorted paths are split
into shards with roughly equal turn counts; duplicates of one conversation may span any number of shards. Within a
shard, the paths form the rows of a padded matrix of turn ids. After a lexsort, a row starts a new node at every
depth from the first column where it differs from the previous row, and ``reduceat`` aggregates all depths at once.

Only the nodes on a shard's first and last path can span shards. These boundary nodes are merged in Spark.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import to_list_array, sanitize_text
from tieout.llm.scratch import materialize
from tieout.llm.words import positions_within_runs
from tieout.operators.joins import broadcast_if_small, lookup_join
from tieout.operators.ordering import with_running_total
from tieout.sources.scratch import new_scratch_path, short_lived_scratch

_DIGEST_BYTES = 16
# Build the matrix a few columns at a time so that one long conversation does not force padding on all the others.
_PANEL_CELLS = 1 << 20
_PANEL_COLUMNS = 256
_SHARDS_PER_TASK = 8

_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_tokens",
)
_PARTIAL_NODE_SCHEMA = (
    ", ".join(f"{name} long" for name in (*_NODE_COLUMNS, "shard", "next_shard"))
    + ", prefix binary, ended array<long>"
)


class Trie(NamedTuple):
    """A prefix trie. Each node is a distinct prefix of turns, keyed by ``depth`` and its minimum ``conv_id``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` (conversations with this
            prefix), ``n_children`` and the ``n_tokens`` of its last turn. ``n_leaves`` and ``saved_tokens`` are
            aggregated over the subtree, including the node itself; each node saves ``n_tokens * (n_convs - 1)``.
        endings: The ids of the conversations that end at a node, as the ascending array ``ended``. If
            ``is_complete`` is false, the node may have additional rows with non-overlapping arrays.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, n_tokens: Column
) -> DataFrame:
    """Return each conversation's concatenated turn digests (``path``) and turn ``sizes``. The root is turn 0."""
    serialized_turn = F.concat_ws(
        ":", F.length(sanitize_text("role")), sanitize_text("role"), sanitize_text()
    )
    digest = F.unhex(F.left(F.sha2(serialized_turn, 256), F.lit(2 * _DIGEST_BYTES)))
    size = F.coalesce(n_tokens.cast("long"), F.lit(0))
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(
        conv_id,
        F.struct("turn", digest.alias("digest"), size.alias("size")).alias("step"),
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    path = f"unhex(concat(repeat('00', {_DIGEST_BYTES}), array_join(transform(steps, step -> hex(step.digest)), '')))"
    return (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(*named_columns(steps="sort_array(collect_list(step))"))
        .select(
            "conv_id", *named_columns(path=path, sizes="concat(array(0L), steps.size)")
        )
    )


def _sort_into_nodes(
    turn_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the turn indices sorted by depth and path, and a mask of the turns that start a new node.

    The turns of each node are contiguous in this order. The sort is stable, so equal paths keep their input order.
    """
    offsets = np.cumsum(lengths) - lengths
    is_node_start = np.zeros(len(turn_ids), bool)
    index_chunks = []
    rows = np.arange(len(lengths))
    prefix_ids = np.zeros(len(lengths), np.int64)
    depth = 0
    while len(rows):
        width = min(
            max(_PANEL_CELLS // len(rows), 1),
            _PANEL_COLUMNS,
            lengths[rows].max() - depth,
        )
        columns = np.arange(depth, depth + width)
        ids = np.where(
            columns < lengths[rows, None],
            turn_ids.take(offsets[rows, None] + columns, mode="clip"),
            0,
        )
        matrix = np.column_stack((prefix_ids, ids))
        order = np.lexsort(matrix.T[::-1])
        rows, matrix = rows[order], matrix[order]
        changed = np.logical_or.accumulate(
            np.diff(matrix, axis=0, prepend=-1) != 0, axis=1
        )[:, 1:]
        is_turn = matrix[:, 1:].T > 0
        index_chunks.append((offsets[rows] + columns[:, None])[is_turn])
        is_node_start[index_chunks[-1]] = changed.T[is_turn]
        depth += width
        has_more_turns = lengths[rows] > depth
        rows = rows[has_more_turns]
        prefix_ids = np.cumsum(changed[:, -1])[has_more_turns]
    return np.concatenate(index_chunks), is_node_start


def _prefix_digests(path: bytes) -> list[bytes]:
    """Return a digest for each prefix of a path, used as the key to match nodes across shards."""
    turns = (
        path[offset : offset + _DIGEST_BYTES]
        for offset in range(0, len(path), _DIGEST_BYTES)
    )
    return list(
        accumulate(
            turns,
            lambda prefix, turn: hashlib.sha256(prefix + turn).digest()[:_DIGEST_BYTES],
        )
    )


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the local trie of one shard. Nodes on its first or last path get a non-null ``prefix``.

    The ``shard`` id is the number of turns that sort before the shard.
    """
    shard, shard_end = shard.sort_by("conv_id"), pc.max(shard["running_total"]).as_py()
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].to_pylist()
    sizes = pc.list_flatten(shard["sizes"]).to_numpy()
    lengths = pc.list_value_length(shard["sizes"]).to_numpy()
    _, ranks = np.unique(
        np.frombuffer(b"".join(paths), f"S{_DIGEST_BYTES}"), return_inverse=True
    )
    turn_order, is_node_start = _sort_into_nodes(ranks + 1, lengths)

    node_starts = np.flatnonzero(is_node_start[turn_order])
    last_turns = np.cumsum(lengths) - 1
    depths = positions_within_runs(lengths)
    node_ids = np.empty(len(turn_order), np.int64)
    node_ids[turn_order] = np.cumsum(is_node_start[turn_order]) - 1

    def reduce_by_node(turn_values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(turn_values[turn_order].astype(np.int64), node_starts)

    min_conv_ids = reduce_by_node(np.repeat(conv_ids, lengths), np.minimum)
    n_children = reduce_by_node(np.roll(is_node_start & (depths > 0), -1))
    is_new_leaf = is_node_start[last_turns] & (n_children[node_ids[last_turns]] == 0)
    saved_tokens = sizes * ~is_node_start
    saved_suffix_sums = (
        np.repeat(np.cumsum(saved_tokens)[last_turns], lengths)
        - np.cumsum(saved_tokens)
        + saved_tokens
    )

    prefixes = np.full(len(node_starts), None)
    for row in (paths.index(min(paths)), paths.index(max(paths))):
        prefixes[node_ids[last_turns[row] + 1 - lengths[row] : last_turns[row] + 1]] = (
            np.array(_prefix_digests(paths[row]), object)
        )
    start_turns = turn_order[node_starts]
    end_node_order = np.argsort(node_ids[last_turns], kind="stable")
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths[start_turns],
            "parent_conv_id": pa.array(
                min_conv_ids[node_ids[start_turns - 1]], mask=depths[start_turns] == 0
            ),
            "n_convs": np.diff(node_starts, append=len(turn_order)),
            "n_children": n_children,
            "n_leaves": reduce_by_node(np.repeat(is_new_leaf, lengths)),
            "saved_tokens": reduce_by_node(saved_suffix_sums),
            "n_tokens": sizes[start_turns],
            "shard": np.full(len(node_starts), shard_end - len(turn_order)),
            "next_shard": np.full(len(node_starts), shard_end),
            "prefix": pa.array(prefixes, pa.binary()),
            "ended": to_list_array(
                conv_ids[end_node_order],
                node_ids[last_turns][end_node_order],
                len(node_starts),
            ),
        }
    )


def _prepare_boundary_merge(partial_nodes: DataFrame) -> DataFrame:
    """Add the merged node id (``whole_id``) to partial boundary nodes and make their metrics additive across shards.

    A partial node that continues from the previous shard needs three corrections. It double-counts the child that
    also continues, and a leaf if the previous shard's last path ends in its subtree. It also omits the tokens saved
    by the first conversation of each continuing node in its subtree.

    The root appears in every shard, so a self-join on ``prefix`` alone would be quadratic. Each partial node is
    joined only to its predecessor and to an aggregate.
    """
    previous_nodes = partial_nodes.selectExpr(
        "prefix", "next_shard AS shard", "n_children = 0 AS was_leaf"
    )
    merged_ids = materialize(
        partial_nodes.groupBy("prefix").agg(*named_columns(whole_id="min(conv_id)"))
    )
    subtree_window = "PARTITION BY shard, continues ORDER BY depth DESC"
    return (
        lookup_join(
            partial_nodes.drop("ended"), broadcast_if_small(merged_ids), "prefix"
        )
        .join(previous_nodes, ["prefix", "shard"], "left")
        .selectExpr("*", "was_leaf IS NOT NULL AS continues")
        .withColumns(
            {
                "n_children": F.expr(
                    f"n_children - INT(continues AND row_number() OVER ({subtree_window}) > 1)"
                ),
                "n_leaves": F.expr(
                    f"n_leaves - count_if(was_leaf) OVER ({subtree_window})"
                ),
                "saved_tokens": F.expr(
                    f"saved_tokens + sum(IF(continues, n_tokens, 0)) OVER ({subtree_window})"
                ),
            }
        )
    )


def _remap_boundary_ids(
    df: DataFrame, id_column: str, depth: str, boundary_nodes: DataFrame
) -> DataFrame:
    """Replace partial node ids at ``depth`` in ``id_column`` with merged ids. Each join key spans only one shard."""
    id_mapping = boundary_nodes.filter("conv_id != whole_id").selectExpr(
        "conv_id AS piece_id", "depth AS piece_depth", "whole_id"
    )
    joined = df.join(
        broadcast_if_small(id_mapping),
        F.expr(f"{id_column} = piece_id AND {depth} = piece_depth"),
        "left",
    )
    return joined.withColumn(id_column, F.coalesce("whole_id", id_column)).select(
        *df.columns
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    shard_turns: int = 1 << 18,
) -> Trie:
    """Build the prefix trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Two turns are equal if their role and full text match, with nulls treated as empty strings. Turns are ordered by
    ``turn``, nulls first, with ties broken by a digest of role and text. A duplicate row counts as an additional
    turn. Rows with a null ``conv_id`` and extra columns are ignored. Empty input produces no nodes.

    Args:
        conv_ids: Rows with a ``conv_id`` to include even if it has no turns. Such a conversation ends at the root.
        n_tokens: The size of a turn, which must depend only on its role and text. Defaults to the text length in
            code points.
        shard_turns: Maximum turns per shard, exceeded by at most one conversation. Bounds task memory and does not
            affect the result.
    """
    spark = turns.sparkSession
    n_shards = _SHARDS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_scratch_path(spark)
    shard = f"(running_total - 1) DIV least({shard_turns}, grand_total DIV {n_shards} + 1) AS shard"
    with short_lived_scratch(spark):
        paths = materialize(
            _build_paths(
                turns,
                conv_ids,
                F.length(sanitize_text()) if n_tokens is None else n_tokens,
            )
        )
        sharded = with_running_total(
            paths, "size(sizes)", ["path", "conv_id"]
        ).selectExpr("*", shard)
        partial_nodes = materialize(
            sharded.groupBy("shard").applyInArrow(
                _build_shard_nodes, _PARTIAL_NODE_SCHEMA
            ),
            path,
        )

    boundary_nodes = materialize(
        _prepare_boundary_merge(partial_nodes.filter("prefix IS NOT NULL"))
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    }
    merged_nodes = boundary_nodes.groupBy("prefix").agg(
        *named_columns(
            **{name: sum_exprs.get(name, f"min({name})") for name in _NODE_COLUMNS}
        )
    )
    nodes = (
        partial_nodes.filter("prefix IS NULL")
        .select(*_NODE_COLUMNS)
        .union(merged_nodes.select(*_NODE_COLUMNS))
    )
    nodes = _remap_boundary_ids(nodes, "parent_conv_id", "depth - 1", boundary_nodes)
    endings = partial_nodes.filter("size(ended) > 0").selectExpr(
        "conv_id", "depth", "ended", "prefix IS NULL AS is_complete"
    )
    return Trie(nodes, _remap_boundary_ids(endings, "conv_id", "depth", boundary_nodes))


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end at each node.

    A single digest cannot be computed in parallel. When an id list spans shards, each part is serialized before
    the shuffle and then streamed through one incremental hash, so the full list is never held in memory.
    """

    def hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), node_rows in groupby(
            rows, lambda row: (row["conv_id"], row["depth"])
        ):
            hasher = hashlib.sha256(next(node_rows)["ids"].encode())
            for row in node_rows:
                hasher.update(f",{row['ids']}".encode())
            yield pa.record_batch(
                {
                    "conv_id": [conv_id],
                    "depth": [depth],
                    "ends_sha256": [hasher.hexdigest()],
                }
            )

    node_key = ["conv_id", "depth"]
    serialized = trie.endings.selectExpr(
        *node_key,
        "is_complete",
        "ended[0] AS first_id",
        "array_join(ended, ',') AS ids",
    )
    sorted_parts = (
        serialized.filter("NOT is_complete")
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "first_id")
    )
    digests = sorted_parts.mapInArrow(
        hash_id_lists, "conv_id long, depth long, ends_sha256 string"
    ).union(serialized.filter("is_complete").selectExpr(*node_key, "sha2(ids, 256)"))
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
