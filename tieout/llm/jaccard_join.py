"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Candidate pairs share a prefix shingle under the first ordering. They must also share one under each additional
ordering, and only pairs that pass every filter are verified on the full sets (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The filters produce no false negatives.

Identical sets are deduplicated before the join. To cluster near-duplicates without enumerating all pairs, each set
is first compared with one central set that shares its prefix. After that, only pairs from different components
need to be compared.

Texts generated from one template fill the same long posting lists without being similar. These lists are merged so
that a pair is compared once rather than once per list, and every long list is processed in tiles of bounded size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.batches import unique_column_name, sanitize_text
from tieout.llm.components import with_component, with_component_id
from tieout.llm.scratch import keeps_only_result, materialize
from tieout.llm.shingles import (
    PARITY_WORDS,
    ShingleConfig,
    are_similar,
    estimate_frequency_levels,
    additional_prefixes,
    shingle_profile,
)
from tieout.operators.graph import connected_components
from tieout.operators.joins import broadcast_if_small, lookup_join

# Number of sets on each side of a tile. A posting list is long if it needs more comparisons than one tile.
_TILE_SETS = 1024


def _row_key() -> Column:
    """Return the key for joining back to the corpus; only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


class _JaccardJoin:
    """Materialized stages of one join. A ``node`` is a distinct shingle set, identified by its first ``row``."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, n_orders: int):
        if width < 1 or n_orders < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and n_orders must be positive, and the threshold above 0 and at most 1"
            )
        self.texts = docs.select(_row_key().alias("key"), sanitize_text().alias("text"))
        self.shingling = ShingleConfig(
            width, Fraction(str(threshold)).limit_denominator(10**6)
        )
        self.n_orders = n_orders
        self.shared, self.of = self.shingling.threshold.as_integer_ratio()
        self.levels = estimate_frequency_levels(self.texts, self.shingling)
        profiles_df = self.texts.select(
            "key",
            shingle_profile(F.col("text"), self.shingling, self.levels).alias("set"),
        )
        self.profiles = materialize(
            profiles_df.select(
                F.monotonically_increasing_id().alias("row"), "key", "set.*"
            )
        )
        nodes_df = (
            self.profiles.filter("size > 0")
            .groupBy("digest")
            .agg(*named_columns(node="min(row)"))
        )
        members_df = lookup_join(self.profiles, nodes_df, "digest")
        self.members = materialize(
            members_df.selectExpr(
                "row", "key", "key.doc_id", "size", "coalesce(node, row) AS node"
            )
        )
        self.postings = materialize(self._postings())

    def _postings(self) -> DataFrame:
        """Build ``(token, node, size, position)`` postings for prefix shingles that may occur in another prefix.

        All sampled shingles are present, so their document frequencies are exact and they are reordered rarest
        first. This is still a single global ordering, and it fills most prefixes with shingles unique to their set.
        Frequent shingles are not counted, because one of them could occur in any fraction of the sets.
        """
        duplicates_df = materialize(self.members.filter("row != node").select("row"))
        sets_df = self.profiles.join(
            broadcast_if_small(duplicates_df), "row", "left_anti"
        ).withColumnRenamed("row", "node")
        tokens_df = sets_df.selectExpr(
            "node",
            "size",
            "n_rare",
            "n_sampled",
            "posexplode(prefix) AS (place, token)",
        )
        posting_cols = (
            "token",
            "node",
            "size",
            "IF(place < n_sampled, -n_sampled, place) AS place",
        )
        rare_df = (
            tokens_df.filter("place < n_rare")
            .selectExpr(*posting_cols)
            .selectExpr("*", "count(*) OVER (PARTITION BY token) AS n_sets")
            .filter("n_sets > 1")
        )
        frequency_rank = "row_number() OVER (PARTITION BY node ORDER BY place >= 0, n_sets DESC, token DESC)"
        reordered_df = rare_df.withColumn(
            "place", F.expr(f"IF(place < 0, -place - {frequency_rank}, place)")
        ).drop("n_sets")
        return (
            reordered_df.union(
                tokens_df.filter("place >= n_rare").selectExpr(*posting_cols)
            )
            .withColumnRenamed("place", "position")
            .filter(f"{self.of} * (size - position) >= {self.shared} * size")
        )

    def _leaves_room(self, one: str, other: str) -> str:
        """Build the positional filter: whether two sets can be similar if this is their first shared shingle."""
        max_overlap = (
            f"least({one}.size - {one}.position, {other}.size - {other}.position)"
        )
        return f"{self.shared + self.of} * {max_overlap} >= {self.shared} * ({one}.size + {other}.size)"

    def central_pairs(self) -> DataFrame:
        """Pair each node with one likely match: the set that most often has the earliest position for its shingles."""
        postings_df = self.postings.selectExpr(
            "token", "struct(position, node, size) AS member"
        )
        centres_by_token = postings_df.filter(
            self._leaves_room("member", "member")
        ).groupBy("token")
        return (
            lookup_join(
                postings_df,
                centres_by_token.agg(*named_columns(centre="min(member)")),
                "token",
                how="inner",
            )
            .filter(
                f"member.node != centre.node AND {self._leaves_room('member', 'centre')}"
            )
            .groupBy(*named_columns(node="member.node", partner="centre.node"))
            .agg(*named_columns(votes="count(*)", position="min(centre.position)"))
            .groupBy("node")
            .agg(
                *named_columns(
                    neighbour="max_by(partner, struct(votes, -position, partner))"
                )
            )
        )

    def _lists(self, postings_df: DataFrame) -> DataFrame:
        """Return the size ``n`` and comparison count ``n_tests`` of each posting list that can produce a pair.

        Sets in a list's ``largest`` component never probe the list; they are only matched by the ``n_seekers`` other
        sets. A list filled by a single cluster of near-duplicates therefore needs no comparisons.
        """
        return (
            postings_df.selectExpr(
                "token", "component", "struct(size, position) AS member"
            )
            .groupBy("token", "component")
            .agg(
                *named_columns(
                    own="count(*)",
                    can_pair=f"bool_or({self._leaves_room('member', 'member')})",
                )
            )
            .groupBy("token")
            .agg(
                *named_columns(
                    n="sum(own)",
                    top="max(struct(own, component))",
                    is_open="count(*) > 1 AND bool_or(can_pair)",
                )
            )
            .filter("is_open")
            .select(
                "token",
                "n",
                *named_columns(largest="top.component", n_seekers="n - top.own"),
            )
            .selectExpr("*", "DOUBLE(n) * n_seekers AS n_tests")
        )

    def _merge_long_lists(self, lists_df: DataFrame) -> DataFrame:
        """Merge overlapping long posting lists where that saves comparisons. Merging can only add candidates."""
        long_lists_df = lists_df.filter(f"n_tests > {_TILE_SETS**2}")
        if long_lists_df.isEmpty():
            return lists_df
        min_tokens_df = long_lists_df.join(
            long_lists_df.groupBy("node").agg(*named_columns(least="min(token)")),
            "node",
        )
        list_groups_df = materialize(
            min_tokens_df.groupBy("token", "n_tests").agg(
                *named_columns(crowd="min(least)")
            )
        )
        merged_df = materialize(
            long_lists_df.join(broadcast_if_small(list_groups_df), "token")
            .groupBy(F.col("crowd").alias("token"), "node", "size", "component")
            .agg(*named_columns(position="min(position)"))
        )
        unmerged_cost_df = list_groups_df.groupBy(F.col("crowd").alias("token")).agg(
            *named_columns(n_apart="sum(n_tests)")
        )
        cheaper_df = materialize(
            self._lists(merged_df)
            .join(unmerged_cost_df, "token")
            .filter("n_tests < n_apart")
            .drop("n_apart")
        )
        merged_tokens_df = materialize(
            list_groups_df.join(
                cheaper_df.selectExpr("token AS crowd"), "crowd", "left_semi"
            )
        )
        unmerged_df = lists_df.join(
            broadcast_if_small(merged_tokens_df), "token", "left_anti"
        )
        return unmerged_df.unionByName(
            merged_df.join(broadcast_if_small(cheaper_df), "token")
        )

    def pairs_between(self, postings_df: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose postings have different ``component`` values."""
        lists_df = self._merge_long_lists(
            materialize(
                lookup_join(postings_df, self._lists(postings_df), "token", how="inner")
            )
        )
        parities_df = self.profiles.selectExpr("row AS node", "parity").join(
            lists_df, "node", "left_semi"
        )
        members_df = lists_df.join(materialize(parities_df), "node")

        def assign_tiles(
            df: DataFrame, count_col: str, other_count_col: str
        ) -> DataFrame:
            band_expr = f"pmod(xxhash64(node), {count_col} DIV {_TILE_SETS} + 1) AS {count_col}_band"
            return df.selectExpr(
                "*",
                band_expr,
                f"explode(sequence(0, {other_count_col} DIV {_TILE_SETS})) AS {other_count_col}_band",
            )

        hamming_distance = " + ".join(
            f"bit_count(one.parity[{i}] ^ other.parity[{i}])"
            for i in range(PARITY_WORDS)
        )
        join_condition = f"""one.token = other.token AND one.n_band = other.n_band
            AND one.n_seekers_band = other.n_seekers_band AND one.component != other.component
            AND (one.component < other.component OR other.component = other.largest)
            AND {self._leaves_room("one", "other")}
            AND {self.shared + self.of}L * ({hamming_distance}) <= {self.of - self.shared} * (one.size + other.size)"""
        return (
            assign_tiles(members_df.filter("component != largest"), "n_seekers", "n")
            .alias("one")
            .join(
                assign_tiles(members_df, "n", "n_seekers").alias("other").hint("merge"),
                F.expr(join_condition),
            )
            .selectExpr(
                "greatest(one.node, other.node) AS node",
                "least(one.node, other.node) AS neighbour",
            )
            .distinct()
        )

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return the ``(node, neighbour)`` candidates that pass the additional prefix filters and exact verification."""
        candidates_df = materialize(candidates_df)
        candidate_rows_df = candidates_df.selectExpr(
            "explode(array(node, neighbour)) AS row"
        )
        keys_df = materialize(
            self.members.join(candidate_rows_df, "row", "left_semi").select(
                "key", "node"
            )
        )
        sets_df = self.texts.join(broadcast_if_small(keys_df), "key").dropDuplicates(
            ["node"]
        )
        prefixes = additional_prefixes(
            F.col("text"), self.shingling, self.levels, self.n_orders
        )
        sets_df = materialize(
            sets_df.select("node", "text", prefixes.alias("prefixes"))
        )

        def join_both_sides(pairs_df: DataFrame, column: str) -> DataFrame:
            left_df = sets_df.selectExpr("node", f"{column} AS one")
            right_df = sets_df.selectExpr("node", f"{column} AS other")
            return pairs_df.join(left_df, "node").join(
                right_df.withColumnRenamed("node", "neighbour"), "neighbour"
            )

        prefixes_overlap = "forall(zip_with(one, other, (a, b) -> arrays_overlap(a, b)), shares -> shares)"
        filtered_df = materialize(
            join_both_sides(candidates_df, "prefixes")
            .filter(prefixes_overlap)
            .select("node", "neighbour")
        )
        verified_df = join_both_sides(filtered_df, "text").filter(
            are_similar(F.col("one"), F.col("other"), self.shingling)
        )
        return materialize(verified_df.select("node", "neighbour"))

    def groups(self) -> DataFrame:
        """Return the members with their connected ``component`` and its minimum document id."""
        initial_components_df = connected_components(self.links(self.central_pairs()))
        cross_links_df = self.links(
            self.pairs_between(with_component(self.postings, initial_components_df))
        )
        components_df = connected_components(
            initial_components_df.selectExpr("node", "component AS neighbour").union(
                cross_links_df
            )
        )
        return with_component_id(self.members, components_df, "doc_id")


@keeps_only_result
def group_similar(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected
    component).

    Text is split on ASCII whitespace, with A-Z lower-cased. A text's shingles are its distinct runs of ``width``
    words, or one shingle of all its words if it has fewer; shingles are compared by 64-bit hash. Two rows are linked
    if their Jaccard similarity is at least ``threshold``. Texts are never truncated.

    A text that is null or has no words has no shingles and no links. Duplicate rows are linked like any identical
    texts, and rows that only share an id are separate documents. A null id becomes the component id only if the
    component has no other id. Other columns are ignored; empty input gives empty output.
    """
    return (
        _JaccardJoin(docs, width, threshold, n_orders)
        .groups()
        .selectExpr("doc_id", "size AS n_shingles", "component_id")
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Return the links of :func:`group_similar` as ``(doc_id, similar_id, is_copy)``, with the smaller id second.

    Documents with identical shingle sets form an equivalence class, represented by its minimum id. The other members
    are listed as copies of that representative, and a link between two classes is listed once, between their
    representatives. Rows with a null id are excluded.
    """
    join = _JaccardJoin(docs.filter("doc_id IS NOT NULL"), width, threshold, n_orders)
    links_df = join.links(
        join.pairs_between(join.postings.withColumn("component", F.col("node")))
    )
    min_ids_df = materialize(
        join.members.groupBy("node").agg(*named_columns(one="min(doc_id)"))
    )
    class_pairs_df = links_df.join(min_ids_df, "node").join(
        min_ids_df.toDF("neighbour", "other"), "neighbour"
    )
    duplicates_df = join.members.join(min_ids_df, "node").filter("doc_id != one")
    return (
        class_pairs_df.selectExpr(
            "greatest(one, other) AS doc_id",
            "least(one, other) AS similar_id",
            "false AS is_copy",
        )
        .union(duplicates_df.selectExpr("doc_id", "one", "true"))
        .distinct()
    )


@keeps_only_result
def _find_duplicate_rows(
    docs: DataFrame, width: int, threshold: float, n_orders: int
) -> DataFrame:
    """Return the ``key`` of all but the first row of each cluster; ``is_kept`` marks keys the first row shares."""
    grouped_df = materialize(_JaccardJoin(docs, width, threshold, n_orders).groups())
    first_rows_df = grouped_df.groupBy("component").agg(
        *named_columns(first="min(struct(doc_id IS NULL, key, row))")
    )
    duplicates_df = lookup_join(grouped_df, first_rows_df, "component").filter(
        "row != first.row"
    )
    return duplicates_df.selectExpr("key", "key = first.key AS is_kept").distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each :func:`group_similar` cluster and all columns."""
    duplicates_df = _find_duplicate_rows(docs, width, threshold, n_orders)
    key_col = unique_column_name(docs, "_key")
    drop_keys_df, keep_one_keys_df = (
        df.select(F.col("key").alias(key_col))
        for df in (duplicates_df, duplicates_df.filter("is_kept"))
    )
    deduped_df = docs.join(
        broadcast_if_small(drop_keys_df), _row_key() == F.col(key_col), "left_anti"
    )
    if keep_one_keys_df.isEmpty():
        return deduped_df
    return deduped_df.union(
        docs.join(broadcast_if_small(keep_one_keys_df), _row_key() == F.col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
