"""Convert provider event amounts to EUR."""

from pyspark.sql import DataFrame

from tieout.functions.money import convert_currency, signed_amount
from tieout.functions.sql import named_columns
from tieout.operators.joins import asof_join


def with_reference_rate(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest staged FX rate published for each row's ``currency`` on or before its ``event_date``."""
    series = rates.selectExpr(
        "currency",
        "rate_date AS reference_fx_rate_date",
        "eur_per_unit AS reference_fx_rate",
    )
    return asof_join(
        events,
        series,
        by="currency",
        day="event_date",
        series_day="reference_fx_rate_date",
    )


def with_eur_value(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each staged event's FX rate and its EUR amount, rounded to cents. Both are null if no rate is found."""
    return with_reference_rate(events, rates).select(
        "*",
        *named_columns(
            event_amount_eur=convert_currency("event_amount", "reference_fx_rate"),
            signed_event_amount_eur=signed_amount("event_amount_eur"),
            reference_fx_age_days="datediff(event_date, reference_fx_rate_date)",
        ),
    )
