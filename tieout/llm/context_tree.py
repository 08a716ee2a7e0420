"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of byte n-gram counts.

A byte is coded as eight binary decisions. Each decision, together with the preceding bits, has a tree of
contexts: the empty context, the last byte, the last two bytes, and so on. Every node averages the
Krichevsky-Trofimov (KT) estimate of its own zero and one counts with the product of its children. A prediction
therefore mixes the estimates of all depths, weighted by how well each explains the training data.

An n-gram is packed into one integer: the coded byte is most significant, followed by its context from nearest to
farthest. Weights are computed bottom-up in bands of at most two levels. Subtrees within a band are independent, and
each has at most 256^2 n-grams regardless of tree depth or context frequency. Spark aggregates each band's results
into the shorter n-grams of its parent band, then works top-down, joining each band to the mixture of all levels above.

Each band has three columns per decision. Its levels assign an n-gram's bit the probability ``own + rest * deeper``,
where ``deeper`` is the probability from the band below. ``weighted`` stores the log probability of each subtree root
on exactly one of its n-grams.
"""

from collections.abc import Iterator
from math import lgamma, log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.scratch import materialize

_BIT_POSITIONS = range(8)
_WEIGHT_COLUMNS = [
    f"{metric}_{bit_pos}"
    for bit_pos in _BIT_POSITIONS
    for metric in ("own", "rest", "weighted")
]
_BAND_SCHEMA = ", ".join(
    [
        "key long",
        "n_train long",
        "n_all long",
        *(f"{column} double" for column in _WEIGHT_COLUMNS),
    ]
)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([lgamma(value) for value in uniques.tolist()])[codes]


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's weighted log probability and the mixture weight of its own KT estimate."""
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - log(pi)
    )
    if log_children is None:
        return log_kt, np.ones(len(log_kt))
    log_total = np.logaddexp(log_kt, log_children)
    return log_total - log(2), np.exp(log_kt - log_total)


def _mix_probability(
    bit: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    kt_weight: np.ndarray,
    child_prob: np.ndarray,
) -> np.ndarray:
    """Return the probability of ``bit`` at a node, given its probability at the child node on the context path."""
    return (
        kt_weight * (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        + (1 - kt_weight) * child_prob
    )


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``subtree`` so that no subtree spans two output tables."""
    pending = []
    for batch in batches:
        subtrees = batch["subtree"].to_numpy()
        if split_index := int(np.searchsorted(subtrees, subtrees[-1])):
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending = []
        pending.append(batch[split_index:])
    if pending:
        yield pa.Table.from_batches(pending)


def _compute_band_weights(grams: pa.Table, depth: int, n_levels: int) -> pa.Table:
    """Compute weights for complete subtrees of ``n_levels`` levels, bottom-up from contexts of ``depth`` bytes.

    A node's key is its context followed by the bits already coded. N-grams without ``children`` columns are leaves.
    """
    keys = grams["key"].to_numpy()
    counts = grams["n_train"].to_numpy()
    band = grams.select(["key", "n_train", "n_all"])
    byte_with_sentinel = keys >> 8 * depth | 256
    context = keys & (1 << 8 * depth) - 1
    for bit_pos in _BIT_POSITIONS:
        prefix = byte_with_sentinel >> 8 - bit_pos
        bit = byte_with_sentinel >> 7 - bit_pos & 1
        node = np.arange(len(keys))
        node_keys = context << 8 | prefix
        zeros = counts * (1 - bit)
        ones = counts * bit
        weighted = (
            grams[f"children_{bit_pos}"].to_numpy()
            if "children_0" in grams.column_names
            else None
        )
        own = np.zeros(len(keys))
        rest = np.ones(len(keys))
        for _ in range(n_levels):
            parent, node_keys = pd.factorize(node_keys)
            node = parent[node]
            zeros = np.bincount(parent, zeros)
            ones = np.bincount(parent, ones)
            weighted, kt_weight = _compute_node_weights(
                zeros, ones, None if weighted is None else np.bincount(parent, weighted)
            )
            own = _mix_probability(bit, zeros[node], ones[node], kt_weight[node], own)
            rest = rest * (1 - kt_weight[node])
            node_keys = node_keys >> 16 << 8 | node_keys & 255
        root_log_probs = np.where(pd.Index(node).duplicated(), 0.0, weighted[node])
        for metric, values in {
            "own": own,
            "rest": rest,
            "weighted": root_log_probs,
        }.items():
            band = band.append_column(f"{metric}_{bit_pos}", [values])
    return band


def _subtrees(grams: DataFrame, depth: int, n_levels: int) -> DataFrame:
    """Repartition and sort n-grams by ``subtree``, their context at the top of a band of ``n_levels`` levels."""
    subtree_expr = (
        f"shiftright(key & {(1 << 8 * depth) - 1}, {8 * (n_levels - 1)}) AS subtree"
    )
    return (
        grams.selectExpr("*", subtree_expr)
        .repartition("subtree")
        .sortWithinPartitions("subtree", "key")
    )


def _compute_mixtures(grams: DataFrame, depth: int) -> DataFrame:
    """Return the n-grams with ``own`` and ``rest`` accumulated over all levels from the root to ``depth`` bytes."""
    if depth == 1:
        # The root band has at most 256^2 n-grams in total, so it is safe to collect.
        root_band = _compute_band_weights(
            grams.toArrow().sort_by("key"), depth, n_levels=2
        )
        return F.broadcast(grams.sparkSession.createDataFrame(root_band, _BAND_SCHEMA))
    n_levels = min(2, depth - 1)

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_subtree(batches):
            yield from _compute_band_weights(table, depth, n_levels).to_batches()

    band = materialize(
        _subtrees(grams, depth, n_levels).mapInArrow(
            compute_partition_weights, _BAND_SCHEMA
        )
    ).alias("band")
    parent_key = F.shiftright("band.key", 8 * n_levels)
    child_aggs = {
        f"children_{bit_pos}": f"sum(weighted_{bit_pos})" for bit_pos in _BIT_POSITIONS
    }
    parent_grams = band.groupBy(parent_key.alias("key")).agg(
        *named_columns(n_train="sum(n_train)", n_all="sum(n_all)", **child_aggs)
    )
    parent_mixtures = _compute_mixtures(parent_grams, depth - n_levels).alias("above")
    return band.join(parent_mixtures, parent_key == F.col("above.key")).selectExpr(
        *("band.key", "band.n_train", "band.n_all"),
        *(
            f"above.own_{bit_pos} + above.rest_{bit_pos} * band.own_{bit_pos} AS own_{bit_pos}"
            for bit_pos in _BIT_POSITIONS
        ),
        *(
            f"above.rest_{bit_pos} * band.rest_{bit_pos} AS rest_{bit_pos}"
            for bit_pos in _BIT_POSITIONS
        ),
    )


def with_log_probability(grams: DataFrame, depth: int) -> DataFrame:
    """Return ``key``, ``n_train``, ``n_all`` and ``log10_p`` for each distinct n-gram.

    ``log10_p`` is the log probability of the coded byte given the preceding ``depth`` bytes. An n-gram with a
    training count of zero is scored like any other but does not affect the model.
    """
    if not 2 <= depth <= 6:
        raise ValueError("the depth must be from 2 to 6 bytes")
    log10_p = " + ".join(f"log10(own_{bit_pos})" for bit_pos in _BIT_POSITIONS)
    return _compute_mixtures(grams, depth).selectExpr(
        "key", "n_train", "n_all", f"{log10_p} AS log10_p"
    )
