"""Summarize, rank and compare exception queues."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if, total, whole_total
from tieout.functions.dates import month_start
from tieout.functions.sql import first_matching_label, literal, named_columns
from tieout.operators.controls import restate_exceptions
from tieout.operators.joins import append_null_row
from tieout.policy import Policy

IS_OPEN = "exception_status = 'OPEN_BREAK'"

# Maps a policy field name to the values to evaluate.
PolicyGrid = Mapping[str, Sequence[int | Decimal]]


def summarize_exceptions(exceptions: DataFrame, *group_by: str) -> DataFrame:
    """Return the exception count and total exposure per group."""
    return exceptions.groupBy(*group_by).agg(
        *named_columns(
            exception_count="count(*)",
            exception_amount_eur=total("exception_amount_eur"),
        )
    )


def compare_queues(**queues: DataFrame) -> DataFrame:
    """Return ``<name>_count`` and ``<name>_amount_eur`` per exception code for each of two named queues."""
    left, right = (
        queue.selectExpr(
            "exception_code", "exception_amount_eur", f"{literal(name)} AS side"
        )
        for name, queue in queues.items()
    )
    return (
        left.union(right)
        .groupBy("exception_code")
        .agg(
            *named_columns(
                **{
                    f"{name}_count": f"count_if(side = {literal(name)})"
                    for name in queues
                },
                **{
                    f"{name}_amount_eur": total(
                        "exception_amount_eur", f"side = {literal(name)}"
                    )
                    for name in queues
                },
            )
        )
    )


def top_exposures(exceptions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest open breaks per exception code, with the code's total open exposure.

    Spark applies the rank limit in each task before the shuffle, so a code's rows are not all sent to one partition.
    """
    open_breaks = exceptions.filter(IS_OPEN)
    order_by = "exception_amount_eur DESC NULLS LAST, business_date, exception_id"
    totals = open_breaks.groupBy("exception_code").agg(
        *named_columns(code_amount_eur=total("exception_amount_eur"))
    )
    return (
        open_breaks.selectExpr(
            "exception_code",
            f"row_number() OVER (PARTITION BY exception_code ORDER BY {order_by}) AS rank_no",
            "exception_id",
            "business_date",
            "datediff(as_of_date, business_date) AS open_days",
            "exception_amount_eur",
        )
        .filter(f"rank_no <= {top_n}")
        .join(totals, "exception_code")
    )


def roll_forward(closing_exceptions: DataFrame, opening_policy: Policy) -> DataFrame:
    """Summarize closing exceptions by code, status under the earlier ``opening_policy``, and closing status."""
    transitions = restate_exceptions(
        closing_exceptions, [(opening_policy, {})]
    ).selectExpr(
        "*",
        "coalesce(status, 'ABSENT') AS opening_status",
        "exception_status AS closing_status",
    )
    return summarize_exceptions(
        transitions, "exception_code", "opening_status", "closing_status"
    )


def get_strictest_policy(policy: Policy, grid: PolicyGrid) -> Policy:
    """Return a policy that flags every exception that any setting in ``grid`` would flag."""
    return replace(
        policy,
        **{name: min(getattr(policy, name), *values) for name, values in grid.items()},
    )


def compute_sensitivity(
    exceptions: DataFrame, policy: Policy, grid: PolicyGrid
) -> DataFrame:
    """Compute queue sizes from the :func:`get_strictest_policy` queue, varying one policy value at a time."""
    scenarios = (
        (
            replace(policy, **{name: value}),
            {
                "parameter_name": literal(name),
                "setting": f"CAST({literal(value)} AS DECIMAL(18,6))",
            },
        )
        for name, values in grid.items()
        for value in values
    )
    return (
        restate_exceptions(append_null_row(exceptions), scenarios)
        .groupBy("parameter_name", "setting")
        .agg(
            *named_columns(
                exception_count="count(status)",
                open_break_count="count_if(status = 'OPEN_BREAK')",
                pending_count="count_if(status = 'PENDING')",
                resolved_count="count_if(status = 'RESOLVED')",
                open_break_amount_eur=total(
                    "exception_amount_eur", "status = 'OPEN_BREAK'"
                ),
            )
        )
    )


def diff_queues(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the exceptions that differ between two queues, as ``before`` and ``after`` structs (null if absent)."""
    row_struct = f"struct({', '.join(column for column in after.columns if column != 'exception_id')})"
    return (
        before.selectExpr("exception_id", f"{row_struct} AS before")
        .join(
            after.selectExpr("exception_id", f"{row_struct} AS after"),
            "exception_id",
            "full",
        )
        .filter("NOT before <=> after")
    )


def filter_material_changes(queue_diff: DataFrame) -> DataFrame:
    """Filter :func:`diff_queues` output to exceptions that opened, closed, or changed status or exposure."""
    change_kind = first_matching_label(
        OPENED="before IS NULL",
        CLOSED="after IS NULL",
        CHANGED=(
            "before.exception_status != after.exception_status "
            "OR NOT before.exception_amount_eur <=> after.exception_amount_eur"
        ),
    )
    return queue_diff.selectExpr(
        "exception_id",
        f"{change_kind} AS change_kind",
        "before.exception_status AS status_before",
        "after.exception_status AS status_after",
        "before.exception_amount_eur AS amount_before_eur",
        "after.exception_amount_eur AS amount_after_eur",
    ).filter("change_kind IS NOT NULL")


def estimate_affected_customers(captures: DataFrame, policy: Policy) -> DataFrame:
    """Estimate distinct paying customers and those affected by an open break, per month and overall (null month).

    ``captures`` must include the customer ID and reconciliation status. The overall row merges the monthly
    HyperLogLog (HLL) sketches, whose standard error is below 1%.
    """
    metrics = {
        "paying_customer_count": "customer",
        "affected_customer_count": value_if(
            "customer", "capture_reconciliation_status = 'OPEN_BREAK'"
        ),
    }
    monthly = (
        captures.filter(f"capture_date <= {literal(policy.as_of)}")
        # Prefix the ID because HLL sketches ignore empty strings, which are valid IDs here.
        .selectExpr("*", "concat('#', customer_id) AS customer")
        .groupBy(*named_columns(month_start=month_start("capture_date")))
        .agg(
            *named_columns(
                capture_count="count(*)",
                **{
                    name: f"hll_sketch_agg({customer_expr}, 14)"
                    for name, customer_expr in metrics.items()
                },
            )
        )
    )
    overall = monthly.agg(
        *named_columns(
            capture_count=whole_total("capture_count"),
            **{name: f"hll_union_agg({name})" for name in metrics},
        )
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "month_start",
        "capture_count",
        *named_columns(
            **{name: f"coalesce(hll_sketch_estimate({name}), 0)" for name in metrics}
        ),
    )
