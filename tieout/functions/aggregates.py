"""Aggregate expressions for matching. Each uses a fixed-size buffer, so memory does not grow with group size."""

from tieout.functions.money import to_money, zero_if_null


def value_if(value: str, condition: str | None) -> str:
    """Return ``value`` where the condition is true or not given, and null otherwise so aggregates ignore it."""
    return f"IF({condition}, {value}, NULL)" if condition else value


def total(amount: str, where: str | None = None) -> str:
    """Sum a monetary amount, ignoring nulls and defaulting to zero."""
    return zero_if_null(f"sum({value_if(amount, where)})")


def whole_total(number: str, where: str | None = None) -> str:
    """Sum integer counts or minor units, ignoring nulls and defaulting to zero."""
    return f"coalesce(sum({value_if(number, where)}), 0)"


def strict_sum(amount: str) -> str:
    """Sum a monetary amount, returning null if any value is null so a partial total is never reported."""
    return to_money(f"IF(count({amount}) = count(*), sum({amount}), NULL)")


def unique_value_or_null(value: str) -> str:
    """Return the group's only distinct non-null value, or null if there is not exactly one."""
    return f"IF(min({value}) = max({value}), min({value}), NULL)"


def single_match_or_null(value: str, where: str) -> str:
    """Return the value of the only row matching ``where``. Multiple matches give null, even if they are equal."""
    return f"IF(count_if({where}) = 1, min({value_if(value, where)}), NULL)"
