"""Configuration set by Finance: control thresholds, provider terms, waivers and reporting periods."""

from dataclasses import dataclass, fields
from datetime import date, timedelta
from decimal import Decimal


def _validate_numeric_fields(config: object) -> None:
    for field in fields(config):
        value = getattr(config, field.name)
        if isinstance(value, float):
            raise TypeError(
                f"{field.name} must be exact: pass a Decimal or an int, not a float"
            )
        if isinstance(value, int | Decimal) and value < 0:
            raise ValueError(f"{field.name} must not be negative, got {value}")


@dataclass(frozen=True)
class Policy:
    """Thresholds for reporting a discrepancy as an exception. A value equal to a threshold is within tolerance.

    Attributes:
        as_of: Cutoff date, also used to age open items. Entities dated later produce no exceptions. This is
            not a point-in-time snapshot: a payout, receipt or posting dated later still counts as a match.
        amount_tolerance: Maximum allowed difference, in EUR, in payout totals, receipts and postings.
        settlement_days: Calendar days allowed for the provider to settle an event.
        bank_days: Calendar days allowed for a paid payout to reach the bank.
        fx_ratio: Maximum allowed relative deviation of the provider's FX rate from the reference rate.
    """

    as_of: date = date(2026, 1, 31)
    amount_tolerance: Decimal = Decimal("0.01")
    settlement_days: int = 5
    bank_days: int = 2
    fx_ratio: Decimal = Decimal("0.03")

    def __post_init__(self) -> None:
        _validate_numeric_fields(self)


@dataclass(frozen=True)
class Terms:
    """The payment provider's contract terms and the expected processing delays.

    Attributes:
        spread_bps: The provider's spread on a currency conversion, in basis points.
        fee_bps: Variable fee on a capture, in basis points of its gross EUR amount.
        fixed_fee_minor: Fixed fee on a capture, in euro cents.
        payout_delay_days: Days from an event to its earliest payout date.
        bank_delay_days: Days from a payout to its credit on the bank statement.
        posting_delay_days: Days from an event or payout to its ledger entry.
    """

    spread_bps: int = 30
    fee_bps: int = 290
    fixed_fee_minor: int = 30
    payout_delay_days: int = 2
    bank_delay_days: int = 1
    posting_delay_days: int = 1

    def __post_init__(self) -> None:
        _validate_numeric_fields(self)


@dataclass(frozen=True)
class Waiver:
    """A Finance-approved waiver for open or pending exceptions with a given code.

    All limits are inclusive, and ``None`` means unbounded.

    Attributes:
        first_date, last_date: The range of business dates covered.
        max_amount_eur: The maximum exposure covered. An unknown exposure exceeds any limit.
        expires_on: The last as-of date on which the waiver applies.
    """

    waiver_id: str
    exception_code: str
    first_date: date | None = None
    last_date: date | None = None
    max_amount_eur: Decimal | None = None
    expires_on: date | None = None

    def __post_init__(self) -> None:
        _validate_numeric_fields(self)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def crossed(cls, date_a: date, date_b: date) -> "Period | None":
        """Return the period covered only by the later of two as-of dates, or ``None`` if they are equal."""
        return (
            None
            if date_a == date_b
            else cls(min(date_a, date_b) + timedelta(days=1), max(date_a, date_b))
        )


DEFAULT_POLICY = Policy()
DEFAULT_TERMS = Terms()
CLOSING_MONTH = Period(DEFAULT_POLICY.as_of.replace(day=1), DEFAULT_POLICY.as_of)
