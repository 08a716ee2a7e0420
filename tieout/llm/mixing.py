"""Mix data sources according to target weights, using only built-in Spark functions.

Each source is allocated a word budget, and its documents are ordered by hash. The budget is filled with as many
full passes (epochs) over the source as fit, and the exact remainder is taken from the start of that order.
Prefix sums are computed per range partition, which handles skewed sources and any number of sources. Only keys
and sizes are sorted, not the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import literal, named_columns
from tieout.llm.batches import unique_column_name
from tieout.llm.scratch import materialize
from tieout.operators.joins import broadcast_if_small
from tieout.operators.ordering import with_row_number, with_running_total


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word count.
    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, and max_epochs above 0"
            )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _shuffle_key(seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "doc_id")


def _with_weight(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        when_clauses = " ".join(
            f"WHEN pool.source <=> {literal(name)} THEN {float(w)!r}D"
            for name, w in weights.items()
        )
        return sources_df.selectExpr("*", f"CASE {when_clauses} ELSE 0D END AS weight")
    weight_literals = ", ".join(f"{float(weight)!r}D" for weight in weights)
    ranked_df = with_row_number(sources_df, [F.asc_nulls_last("pool.source")])
    return ranked_df.selectExpr(
        *sources_df.columns,
        f"array({weight_literals})[(row_no - 1) % {len(weights)}] AS weight",
    )


def _compute_source_targets(doc_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, with the target split into ``epochs`` and ``extra`` words."""
    sources_df = materialize(
        _with_weight(
            doc_sizes_df.groupBy("pool").agg(*named_columns(source_size="sum(size)")),
            config.weights,
        )
    )
    cap_expr = f"{float(config.max_epochs)!r}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap_expr} <= weight * {words_per_weight!r}D"
        total_words, capped_words, uncapped_weight = sources_df.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, {cap_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = float(
            (Fraction(str(config.volume)) * total_words - Fraction(capped_words))
            / Fraction(uncapped_weight)
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources_df.select(
        "pool",
        "source_size",
        *named_columns(
            target=f"least({cap_expr}, weight * {words_per_weight!r}D)",
            budget="CAST(round(target) AS BIGINT)",
            epochs="budget DIV greatest(source_size, 1)",
            extra="budget - epochs * source_size",
        ),
    )


def _allocate_word_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``pool``, ``key``, ``size``, source-level targets and ``share`` of the extra words."""
    doc_sizes_df = materialize(
        docs.select(
            _null_safe_source_key().alias("pool"),
            _shuffle_key(config.seed).alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    return (
        with_running_total(doc_sizes_df, "size", ["key", "row"], within=["pool"])
        .join(broadcast_if_small(_compute_source_targets(doc_sizes_df, config)), "pool")
        .selectExpr(
            "*", "least(size, greatest(extra - (running_total - size), 0)) AS share"
        )
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for each row of ``docs``.

    Sizes are word counts, splitting on ASCII whitespace. ``taken`` is the number of words sampled from the row
    across all epochs. Its sum per source equals the target, rounded to the nearest integer.

    Null or empty texts have size 0, a null source is treated as its own source, and rows with a null ``doc_id``
    are sampled normally. Duplicate rows count separately. Extra columns are ignored, and empty input returns an
    empty plan. If every source reaches its ``max_epochs`` cap, the mix is smaller than requested. The result is
    deterministic for the same rows and config.
    """
    return _allocate_word_budget(docs, config).selectExpr(
        "key.doc_id",
        "pool.source",
        "size",
        "source_size",
        "target",
        "epochs * size + share AS taken",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row once per ``epoch`` (0-based) that samples it.

    The text that exhausts a source's budget is truncated at the last word that fits. Rows with no words are
    dropped. An existing ``epoch`` column is overwritten, and all other columns are preserved.
    """
    allocations_df = materialize(
        _allocate_word_budget(docs, config).select(
            "pool", "key", "size", "share", "epochs"
        )
    )
    cutoffs_df = allocations_df.groupBy("pool").agg(
        *named_columns(epochs="max(epochs)", last_key="max(IF(share > 0, key, NULL))")
    )
    cutoffs_df = broadcast_if_small(materialize(cutoffs_df))
    # Only duplicate rows have equal keys. At the cutoff key, each duplicate may have a different share.
    cutoff_shares_df = (
        allocations_df.drop("epochs")
        .join(cutoffs_df, "pool")
        .filter("key = last_key AND share > 0")
    )

    plan_col = unique_column_name(docs, "_plan")
    key = _shuffle_key(config.seed)
    pool, epochs, last_key = (
        F.col(plan_col)[field] for field in ("pool", "epochs", "last_key")
    )
    joined_df = docs.filter(F.col("text").rlike(r"\S")).join(
        cutoffs_df.select(F.struct("*").alias(plan_col)),
        _null_safe_source_key() == pool,
    )
    n_copies = epochs + F.when(key < last_key, 1).otherwise(0)
    full_docs_df = joined_df.filter(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), n_copies - 1))
    )

    truncate_expr = (
        rf"regexp_substr(text, concat(r'^(?:\s*+\S++){{', {plan_col}.share, '}}+'))"
    )
    cutoff_docs_df = (
        joined_df.filter(key == last_key)
        .dropDuplicates([plan_col])
        .drop(plan_col)
        .join(
            cutoff_shares_df.select(F.struct("*").alias(plan_col)),
            _null_safe_source_key() == pool,
        )
        .withColumns(
            {
                "text": F.expr(
                    f"IF({plan_col}.share = {plan_col}.size, text, {truncate_expr})"
                ),
                "epoch": epochs,
            }
        )
    )
    return full_docs_df.drop(plan_col).union(cutoff_docs_df.drop(plan_col))
