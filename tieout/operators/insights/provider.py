"""Analyze the payment provider's effective costs and the distribution of its FX rates and settlement delays."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if, total
from tieout.functions.dates import month_start
from tieout.functions.money import RATE_TYPE, to_money, safe_divide
from tieout.functions.sql import all_of, literal, named_columns, inline_rows
from tieout.operators.flags import event_flags
from tieout.operators.joins import broadcast_if_small, lookup_join
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.ordering import lower_median
from tieout.policy import Policy
from tieout.sources.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_spread_cost(itemized_events: DataFrame) -> DataFrame:
    """Compute FX spread and fee costs per month and currency for captures with exactly one settlement item."""
    amount_columns = {
        "reference_amount_eur": "event_amount_eur",
        "provider_gross_eur": "settlement_gross_eur_amount",
        "fee_amount_eur": "settlement_fee_eur_amount",
    }
    has_all_amounts = all_of(
        f"{amount} IS NOT NULL" for amount in amount_columns.values()
    )
    return (
        itemized_events.filter(
            f"{IS_CAPTURE} AND settlement_item_count = 1 AND {has_all_amounts}"
        )
        .groupBy(*named_columns(month_start=month_start("event_date")), "currency")
        .agg(
            *named_columns(
                capture_count="count(*)",
                **{name: total(amount) for name, amount in amount_columns.items()},
            )
        )
        .select(
            "*",
            *named_columns(
                spread_cost_eur=to_money("reference_amount_eur - provider_gross_eur"),
                total_cost_bps=to_money(
                    f"10000 * {safe_divide('spread_cost_eur + fee_amount_eur', 'reference_amount_eur', 6)}"
                ),
            ),
        )
    )


def find_spread_outliers(
    itemized_events: DataFrame,
    policy: Policy,
    mad_multiplier: int,
    min_deviation: Decimal,
) -> DataFrame:
    """Find events whose FX rate variance is an outlier for their currency, using median absolute deviation (MAD).

    ``min_deviation`` is a lower bound on the outlier threshold, which matters when nearly all rates are equal. Both
    medians are exact and are computed from the counts of distinct ratios rather than from individual events.
    """
    variance_column = "psp_fx_rate_variance_ratio"
    conversions = materialize(
        itemized_events.filter(f"{variance_column} IS NOT NULL").select(
            "financial_event_id", "currency", variance_column
        )
    )
    abs_deviation = f"abs({variance_column} - median_ratio)"

    def compute_medians(df: DataFrame, value_expr: str, alias: str) -> DataFrame:
        frequencies = df.groupBy("currency", *named_columns(value=value_expr)).agg(
            *named_columns(events="count(*)")
        )
        medians = lower_median(frequencies, "value", "events", by="currency")
        return broadcast_if_small(
            materialize(
                medians.selectExpr(
                    "currency", f"CAST(median AS {RATE_TYPE}) AS {alias}"
                )
            )
        )

    with_median = lookup_join(
        conversions,
        compute_medians(conversions, variance_column, "median_ratio"),
        "currency",
    )
    return (
        lookup_join(
            with_median,
            compute_medians(with_median, abs_deviation, "deviation_ratio"),
            "currency",
        )
        .filter(
            f"{abs_deviation} > greatest({mad_multiplier} * deviation_ratio, {literal(min_deviation)})"
        )
        .select(
            "*",
            *named_columns(
                is_fx_rate_outlier=event_flags(policy)["is_fx_rate_outlier"]
            ),
        )
    )


def capture_quantiles(mapping: DataFrame) -> DataFrame:
    """Compute min, max and approximate p50/p90/p99 of capture amount, settlement delay and FX variance per currency."""
    measures = (
        "event_amount_eur",
        "settlement_delay_days",
        "psp_fx_rate_variance_ratio",
    )

    def build_stats_struct(column: str) -> str:
        quantiles = (
            f"percentile_approx({column}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
        )
        return f"named_struct('n', count({column}), 'low', min({column}), 'high', max({column}), 'at', {quantiles})"

    return (
        mapping.filter(IS_CAPTURE)
        .select(
            "currency",
            *named_columns(**{name: f"CAST({name} AS DOUBLE)" for name in measures}),
        )
        .groupBy("currency")
        .agg(*named_columns(**{name: build_stats_struct(name) for name in measures}))
        .selectExpr(
            "currency",
            inline_rows(
                *({"measure_name": literal(name), "spread": name} for name in measures)
            ),
        )
        .filter("spread.n > 0")
        .selectExpr(
            "currency",
            "measure_name",
            "spread.n AS value_count",
            "spread.low AS min_value",
            "spread.at[0] AS p50",
            "spread.at[1] AS p90",
            "spread.at[2] AS p99",
            "spread.high AS max_value",
        )
    )


def with_payment_method(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``payment_method_type`` from each event's payment attempt, or null if there is no attempt."""
    return lookup_join(
        events,
        attempts.select("payment_attempt_id", "payment_method_type"),
        "payment_attempt_id",
    )


def fit_fee_schedule(
    items: DataFrame, events: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Fit a linear regression of fee on gross amount per payment method, using the captures' settlement items."""
    gross = "settlement_gross_eur_minor"
    fee = "fee_eur_minor"
    captures = with_payment_method(events.filter(IS_CAPTURE), attempts)
    payment_methods = captures.select("financial_event_id", "payment_method_type")
    has_slope = f"min({gross}) < max({gross})"
    return (
        lookup_join(
            items.dropna(subset=[gross, fee]),
            payment_methods,
            "financial_event_id",
            how="inner",
        )
        .groupBy("payment_method_type")
        .agg(
            *named_columns(
                item_count="count(*)",
                variable_fee_bps=value_if(
                    f"regr_slope({fee}, {gross}) * 10000", has_slope
                ),
                fixed_fee_cents=value_if(f"regr_intercept({fee}, {gross})", has_slope),
            )
        )
    )
