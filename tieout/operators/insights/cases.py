"""Group related open exceptions (reconciliation breaks) into cases.

Breaks on a capture or its reversals are assigned to that capture, and then to its payout or invoice if either
has a break. Only payouts and invoices with breaks can link captures together, so they are the only nodes passed
to the connected components algorithm.
"""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import total
from tieout.functions.sql import literal, named_columns
from tieout.operators.graph import connected_components
from tieout.operators.insights.queue import IS_OPEN
from tieout.operators.joins import lookup_join, join_summary, union_all
from tieout.operators.kpis import with_capture_id
from tieout.sources.scratch import materialize

# Payouts sort first, so most components start out as star graphs centred on their payout.
_NODE_ORDER = ("SETTLEMENT", "INVOICE", "FINANCIAL_EVENT")
_LINKS_PAYOUT_AND_INVOICE = "(payout IS NOT NULL AND invoice IS NOT NULL)"


def group_into_cases(
    exceptions: DataFrame, captures: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each open exception with its case's ID, exception count and total amount.

    ``captures`` maps each capture to its invoice and payout.
    """
    breaks = exceptions.filter(IS_OPEN).select(
        "exception_id", "entity_type", "entity_id", "exception_amount_eur"
    )
    event_breaks = with_capture_id(breaks, events)
    affected_captures = materialize(
        _find_affected_captures(captures, breaks, event_breaks)
    )
    components = connected_components(
        affected_captures.filter(_LINKS_PAYOUT_AND_INVOICE).selectExpr(
            "invoice AS node", "payout AS neighbour"
        )
    )

    capture_node_id = _node_id("FINANCIAL_EVENT", "capture_id")
    nodes_by_capture = affected_captures.selectExpr(
        "capture_id", f"coalesce(payout, invoice, {capture_node_id}) AS anchor"
    )
    event_break_nodes = lookup_join(
        event_breaks, nodes_by_capture, "capture_id"
    ).selectExpr(
        *breaks.columns,
        f"coalesce(anchor, {_node_id('FINANCIAL_EVENT', 'entity_id')}) AS node",
    )
    all_break_nodes = union_all(
        [
            event_break_nodes,
            _breaks_for_entity_type(breaks, "INVOICE"),
            _breaks_for_entity_type(breaks, "SETTLEMENT"),
        ]
    )
    case_members = materialize(
        lookup_join(all_break_nodes, components, "node").selectExpr(
            "exception_id",
            "exception_amount_eur",
            "coalesce(component, node) AS component",
        )
    )
    cases = case_members.groupBy("component").agg(
        *named_columns(
            case_id="min(exception_id)",
            case_exception_count="count(*)",
            case_amount_eur=total("exception_amount_eur"),
        )
    )
    return lookup_join(case_members, cases, "component").drop(
        "component", "exception_amount_eur"
    )


def _node_id(entity_type: str, key_col: str) -> str:
    return f"concat('{_NODE_ORDER.index(entity_type)}', {key_col})"


def _breaks_for_entity_type(breaks: DataFrame, entity_type: str) -> DataFrame:
    entity_breaks = breaks.filter(f"entity_type = {literal(entity_type)}")
    return entity_breaks.selectExpr(
        "*", f"{_node_id(entity_type, 'entity_id')} AS node"
    )


def _find_affected_captures(
    captures: DataFrame, breaks: DataFrame, event_breaks: DataFrame
) -> DataFrame:
    """Return captures that have their own breaks or link a payout and an invoice that both have breaks.

    ``payout`` and ``invoice`` hold node IDs, and are null if that entity has no break.
    """

    def get_nodes_with_breaks(entity_type: str, alias: str) -> DataFrame:
        return (
            _breaks_for_entity_type(breaks, entity_type)
            .selectExpr("entity_id", f"node AS {alias}")
            .distinct()
        )

    capture_break_flags = event_breaks.groupBy("capture_id").agg(
        *named_columns(has_own_break="true")
    )
    return (
        join_summary(captures, capture_break_flags, "capture_id")
        .transform(
            lookup_join,
            get_nodes_with_breaks("SETTLEMENT", "payout"),
            "settlement_id",
            "entity_id",
        )
        .transform(
            lookup_join,
            get_nodes_with_breaks("INVOICE", "invoice"),
            "invoice_id",
            "entity_id",
        )
        .filter(f"has_own_break OR {_LINKS_PAYOUT_AND_INVOICE}")
        .select("capture_id", "payout", "invoice")
    )
