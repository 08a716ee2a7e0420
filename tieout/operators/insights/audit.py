"""Produce audit evidence: sample captures and trace incorrectly chained reversals to their root capture."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if
from tieout.functions.money import from_minor_units
from tieout.functions.sql import first_matching_label, literal, named_columns
from tieout.operators.graph import resolve_chain_ends
from tieout.operators.joins import lookup_join
from tieout.operators.matching.payments import IS_CAPTURE, IS_REVERSAL
from tieout.operators.ordering import with_running_total
from tieout.policy import Policy
from tieout.sources.scratch import materialize


def monetary_unit_sample(
    valued_events: DataFrame, policy: Policy, sample_size: int
) -> DataFrame:
    """Sample captures at ``sample_size`` evenly spaced points of their cumulative amount, ordered by event time.

    Sampling point k is at (2k - 1) / (2 * sample_size) of the total. The number of points up to any running total
    is computed by division, so the points never need to be generated or joined.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be positive, got {sample_size}")

    def count_points_up_to(cents_expr: str) -> str:
        return f"((CAST({cents_expr} AS DECIMAL(20,0)) * {2 * sample_size} + grand_total) DIV (2 * grand_total))"

    is_in_scope = f"{IS_CAPTURE} AND event_date <= {literal(policy.as_of)} AND event_amount_eur > 0"
    population = valued_events.filter(is_in_scope).selectExpr(
        "financial_event_id",
        "event_at",
        "event_amount_eur",
        "CAST(event_amount_eur * 100 AS BIGINT) AS cents",
    )
    return (
        with_running_total(population, "cents", ["event_at", "financial_event_id"])
        .select(
            "financial_event_id",
            "event_at",
            "event_amount_eur",
            *named_columns(
                cumulative_amount_eur=from_minor_units("running_total"),
                hit_count=f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - cents')}",
            ),
        )
        .filter("hit_count > 0")
    )


def trace_root_captures(events: DataFrame) -> DataFrame:
    """Trace each refund and chargeback through any intermediate reversals to its root capture.

    A single join resolves reversals whose parent is a capture or is missing. Only chained reversals need
    iterative traversal.
    """
    reversals = events.filter(IS_REVERSAL).selectExpr(
        "financial_event_id AS node", "original_capture_id AS next"
    )
    parents = events.select("financial_event_id", "event_type")
    links = materialize(
        lookup_join(reversals, parents, "next", "financial_event_id").select(
            "node",
            "next",
            *named_columns(
                is_chained=f"({IS_REVERSAL}) IS TRUE", root=value_if("next", IS_CAPTURE)
            ),
        )
    )
    direct_reversals = links.filter("NOT is_chained").select("node", "root")
    chained_reversals = lookup_join(
        resolve_chain_ends(links.filter("is_chained")),
        direct_reversals,
        "chain_end",
        "node",
    )
    return (
        direct_reversals.selectExpr("*", "0L AS hops", "false AS is_endless")
        .unionByName(chained_reversals.drop("chain_end"))
        .select(
            *named_columns(
                financial_event_id="node",
                outcome=first_matching_label(
                    CYCLE="is_endless", BROKEN="root IS NULL", otherwise="RESOLVED"
                ),
                root_capture_id="root",
                hop_count=value_if("hops + 1", "root IS NOT NULL"),
            )
        )
    )
