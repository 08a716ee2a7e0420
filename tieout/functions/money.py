"""Exact decimal arithmetic for money and rates. Casts round half away from zero; doubles are never used."""

from collections.abc import Iterable
from decimal import Decimal

from tieout.functions.sql import all_of, case_when, literal

MONEY_TYPE = "DECIMAL(18,2)"
RATE_TYPE = "DECIMAL(18,8)"


def to_money(value: str) -> str:
    """Cast ``value`` to ``MONEY_TYPE``, rounding to cents.

    Apply this to a sum before multiplying or dividing it: with higher-precision decimals Spark reduces the scale
    of the result, which would cause double rounding.
    """
    return f"CAST({value} AS {MONEY_TYPE})"


def zero_if_null(amount: str) -> str:
    """Cast an amount to ``MONEY_TYPE``, replacing null with zero."""
    return to_money(f"coalesce({amount}, 0)")


def from_minor_units(minor_units: str) -> str:
    """Convert minor units (hundredths of a currency unit) to a decimal amount."""
    return to_money(f"({minor_units}) * 0.01BD")


def scale_minor_units(minor_units: str, factor: str) -> str:
    """Multiply minor units by a decimal factor and round to whole minor units."""
    return f"CAST(round(CAST({minor_units} AS DECIMAL(19,0)) * {factor}) AS BIGINT)"


def from_basis_points(basis_points: int) -> str:
    """Convert basis points to an exact decimal factor."""
    return literal(Decimal(basis_points).scaleb(-4))


def signed_amount(amount: str, event_type: str = "event_type") -> str:
    """Sign an amount: positive for captures, negative for refunds and chargebacks, null for other event types."""
    return case_when(
        event_type,
        {"CAPTURE": amount, "REFUND": f"-({amount})", "CHARGEBACK": f"-({amount})"},
    )


def convert_currency(amount: str, rate: str) -> str:
    """Multiply an amount by an exchange rate, rounding once to cents."""
    return to_money(f"({amount}) * {rate}")


def safe_divide(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round to ``scale`` decimal places. Returns null if the denominator is zero."""
    return f"CAST(try_divide({numerator}, {denominator}) AS DECIMAL(18,{scale}))"


def invert_rate(rate: str) -> str:
    """Return the reciprocal of a rate to eight decimal places, or null if the rate is zero."""
    return safe_divide("1BD", rate, 8)


def variance_ratio(rate: str, benchmark: str) -> str:
    """Return the relative difference between ``rate`` and ``benchmark``, positive when ``rate`` is higher."""
    return safe_divide(f"{rate} - {benchmark}", benchmark, 8)


def max_abs_difference(differences: Iterable[str]) -> str:
    """Return the largest absolute value among two or more differences, ignoring nulls."""
    return "greatest(" + ", ".join(f"abs({diff})" for diff in differences) + ")"


def within_tolerance(
    differences: Iterable[str], tolerance: Decimal, evaluable: str = "true"
) -> str:
    """Check whether all absolute differences are within the tolerance. Returns null if this cannot be determined."""
    return f"IF({evaluable}, {all_of(f'abs({diff}) <= {literal(tolerance)}' for diff in differences)}, NULL)"
