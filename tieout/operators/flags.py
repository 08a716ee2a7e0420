"""Check differences against policy tolerances. A flag is null if its control could not be evaluated."""

from tieout.functions.money import within_tolerance
from tieout.functions.sql import literal
from tieout.operators.matching.ledger import EVENT_DIFF_COLUMNS, SETTLEMENT_DIFF_COLUMNS
from tieout.operators.matching.payouts import HEADER_DIFF_COLUMNS
from tieout.policy import Policy

_POSTED_ONCE = "posted_journal_entry_count = 1"
_BALANCE_DIFF_COLUMNS = ("posted_journal_balance_difference_eur",)


def event_flags(policy: Policy) -> dict[str, str]:
    """Return flag expressions, keyed by column name, for events joined to their items and postings."""
    tolerance = policy.amount_tolerance
    return {
        "is_fx_rate_outlier": f"abs(psp_fx_rate_variance_ratio) > {literal(policy.fx_ratio)}",
        "is_ledger_amount_within_tolerance": within_tolerance(
            EVENT_DIFF_COLUMNS, tolerance, _POSTED_ONCE
        ),
        "is_journal_balanced_within_tolerance": within_tolerance(
            _BALANCE_DIFF_COLUMNS, tolerance, _POSTED_ONCE
        ),
    }


def settlement_flags(policy: Policy) -> dict[str, str]:
    """Return flag expressions, keyed by column name, for payouts joined to their item totals, receipt and postings."""
    tolerance = policy.amount_tolerance
    return {
        "is_settlement_total_within_tolerance": within_tolerance(
            HEADER_DIFF_COLUMNS, tolerance
        ),
        "is_bank_amount_within_tolerance": within_tolerance(
            ["bank_minus_settlement_amount"], tolerance
        ),
        "is_ledger_amount_within_tolerance": within_tolerance(
            SETTLEMENT_DIFF_COLUMNS, tolerance, _POSTED_ONCE
        ),
        "is_journal_balanced_within_tolerance": within_tolerance(
            _BALANCE_DIFF_COLUMNS, tolerance, _POSTED_ONCE
        ),
    }
