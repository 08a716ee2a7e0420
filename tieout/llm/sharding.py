"""Split a corpus into shards, minimizing the size of the largest shard.

Identical texts form a group that is never split, and groups are ordered by text hash. A binary search finds the
minimum capacity at which greedily filling shards in that order needs no more than the requested number of shards.
Among the split points that respect this capacity, the most balanced ones are chosen.

The search runs on a histogram of the group boundaries rather than on the groups themselves. Where the histogram is
too coarse, it assumes a split is possible at any offset, which can only underestimate the capacity. Spark then
refines only those ranges until every split point is a real group boundary, at which point the result is optimal.
"""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import unique_column_name
from tieout.llm.scratch import materialize
from tieout.operators.joins import lookup_join
from tieout.operators.ordering import with_running_total

_CELLS_PER_SHARD = 64
_CELLS_PER_REFINEMENT = 1 << 17


def _bucket_index(edges: np.ndarray, column: str) -> Column:
    """Return the bucket index of ``column``: the number of sorted ``edges`` less than or equal to its value."""

    @F.arrow_udf("int")
    def bucketize(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(edges, values.to_numpy(), side="right"), pa.int32()
        )

    return bucketize(column)


class _BoundaryHistogram:
    """Histogram of the byte offsets at which groups end, with the minimum, maximum and count for each bucket."""

    def __init__(self, groups: DataFrame, edges: np.ndarray):
        agg_exprs = named_columns(
            low="min(end)",
            high="max(end)",
            n="count(*)",
            first="min(digest)",
            last="max(digest)",
        )
        buckets = (
            groups.groupBy(_bucket_index(edges, "end"))
            .agg(*agg_exprs)
            .toArrow()
            .sort_by("low")
            .to_pydict()
        )
        self.low = [0, *buckets["low"]]
        self.high = [0, *buckets["high"]]
        self.n = [1, *buckets["n"]]
        self.digest_ending_at = dict(
            zip(buckets["low"] + buckets["high"], buckets["first"] + buckets["last"])
        )
        self.total = self.high[-1]
        self.guessed: set[tuple[int, int]] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below and at or above ``offset``.

        If the bucket is too coarse, treat ``offset`` as a boundary and add the bucket to ``guessed`` for refinement.
        """
        offset = min(max(offset, 0), self.total)
        bucket = bisect_right(self.low, offset) - 1
        low, high = self.low[bucket], self.high[bucket]
        if offset > high:
            return high, self.low[bucket + 1]
        if low < offset < high:
            if self.n[bucket] == 2:
                return low, high
            # Refine the adjacent buckets too, since the split point often moves into one as other splits are refined.
            self.guessed.update(
                zip(
                    self.low[bucket - 1 : bucket + 2],
                    self.high[bucket - 1 : bucket + 2],
                )
            )
        return offset, offset


def _min_shard_capacity(histogram: _BoundaryHistogram, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = histogram.around(offset + capacity)[0]
        return offset == histogram.total

    return bisect_left(range(histogram.total), True, key=is_feasible)


def _balanced_split_offsets(
    histogram: _BoundaryHistogram, n_shards: int, capacity: int
) -> list[int]:
    """Choose each split closest to an equal share of the remaining bytes, keeping all shards within ``capacity``."""
    min_offsets = [histogram.total]
    for _ in range(n_shards - 1):
        min_offsets.append(histogram.around(min_offsets[-1] - capacity)[1])
    splits = [0]
    for n_remaining in range(n_shards, 1, -1):
        target = splits[-1] + max((histogram.total - splits[-1]) // n_remaining, 1)
        lower, upper = histogram.around(target)
        nearest = (
            lower if lower > splits[-1] and target - lower <= upper - target else upper
        )
        splits.append(
            min(
                max(nearest, min_offsets[n_remaining - 1]),
                histogram.around(splits[-1] + capacity)[0],
            )
        )
    return splits[1:]


def _shard_boundary_digests(df: DataFrame, n_shards: int) -> np.ndarray:
    """Return the digest of the last group in each shard, excluding the final shard."""
    group_sizes = df.groupBy("digest").agg(*named_columns(size="sum(size)"))
    groups = materialize(
        with_running_total(group_sizes, "size", ["digest"]).selectExpr(
            "digest", "running_total AS end"
        )
    )
    pending_ranges, n_edges = {
        (0, groups.agg(F.max("end")).first()[0] or 0)
    }, _CELLS_PER_SHARD * n_shards
    edges = np.zeros(0, np.int64)
    while pending_ranges:
        edges = np.union1d(
            edges,
            np.concatenate(
                [
                    np.linspace(*bounds, n_edges).astype(np.int64)
                    for bounds in pending_ranges
                ]
            ),
        )
        histogram = _BoundaryHistogram(groups, edges)
        capacity = _min_shard_capacity(histogram, n_shards)
        histogram.guessed.clear()
        splits = _balanced_split_offsets(histogram, n_shards, capacity)
        pending_ranges = histogram.guessed
        n_edges = max(
            _CELLS_PER_REFINEMENT // max(len(pending_ranges), 1), _CELLS_PER_SHARD
        )
    return np.array(
        [histogram.digest_ending_at[offset] for offset in splits if offset], np.int64
    )


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the row's zero-based position within its shard.

    The size is the UTF-8 byte length of ``text`` plus one; null text is sized and grouped as an empty string.
    Slots are ordered by group and then by ``doc_id``, nulls first; duplicate rows each get their own slot.
    Trailing shards are empty only if there are too few groups. Empty input produces an empty result.

    ``text`` is dropped so that it is never shuffled. All other input columns are kept, except that existing
    ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    return _place(docs, n_shards).select("others.*", "size", "shard", "slot")


def _place(docs: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = F.coalesce("text", F.lit(""))
    passthrough_columns = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.drop("text", "size", "shard", "slot").columns
    ]
    hashed = materialize(
        docs.select(
            F.struct(*passthrough_columns).alias("others"),
            F.xxhash64(text).alias("digest"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sharded = hashed.withColumn(
        "shard", _bucket_index(_shard_boundary_digests(hashed, n_shards) + 1, "digest")
    )
    numbered = with_running_total(
        sharded, "1L", ["digest", "others.doc_id", "row"], within=["shard"]
    )
    return numbered.withColumn("slot", F.col("running_total") - 1)


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Like :func:`assign_shards`, but keep ``text``. Texts are deduplicated before the join to reduce shuffle size."""
    join_key = unique_column_name(docs, "_text_key")
    keyed = docs.withColumn(join_key, F.unhex(F.sha2("text", 256)))
    distinct_texts = keyed.select(join_key, "text").dropDuplicates([join_key])
    assignments = assign_shards(keyed, n_shards)
    joined = lookup_join(
        assignments.select(join_key, F.struct("*").alias("placed")),
        distinct_texts,
        join_key,
    )
    return joined.select("placed.*", "text").drop(join_key)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new ``shard=<n>`` partition per shard. Reading its files in name order yields rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
