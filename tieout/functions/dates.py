"""Date arithmetic on business dates, which are always in UTC."""

from tieout.functions.sql import literal
from tieout.policy import Period


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def month_number(date_expr: str) -> str:
    """Return a month index that increases by one with each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def within(date_expr: str, period: Period) -> str:
    """Check whether a date falls within the period, inclusive of both bounds."""
    return f"({date_expr} >= {literal(period.start)} AND {date_expr} <= {literal(period.end)})"


def add_months_iteratively(start: str, months_per_step: str, steps: str) -> str:
    """Add months one step at a time, carrying end-of-month clamping forward to later steps.

    January 31 becomes February 28 and then March 28. The resulting day of month is therefore the minimum across
    all steps. It cannot decrease after the first 24 steps, which cover a 28-day February.
    """
    target = f"add_months({start}, {steps} * {months_per_step})"
    step_days = f"transform(sequence(0, least({steps}, 24)), n -> day(add_months({start}, n * {months_per_step})))"
    return f"IF(day({start}) <= 28, {target}, date_add({month_start(target)}, array_min({step_days}) - 1))"
