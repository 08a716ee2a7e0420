"""Chart of accounts and the expected posting for each event type."""

from typing import NamedTuple

BANK = "1100"
PSP_CLEARING = "1200"
SALES_CLEARING = "4000"
PROCESSING_FEES = "6100"
CHARGEBACK_LOSS = "6200"
CUSTOMER_REFUNDS = "6300"

# Ledger account name for each account code.
ACCOUNT_NAMES = {
    BANK: "BANK",
    PSP_CLEARING: "PSP_CLEARING",
    SALES_CLEARING: "SALES_CLEARING",
    PROCESSING_FEES: "PAYMENT_PROCESSING_FEES",
    CHARGEBACK_LOSS: "CHARGEBACK_LOSS",
    CUSTOMER_REFUNDS: "CUSTOMER_REFUNDS",
}


class Posting(NamedTuple):
    """The debit and credit accounts of a journal entry."""

    debit: str
    credit: str


EVENT_POSTINGS = {
    "CAPTURE": Posting(debit=PSP_CLEARING, credit=SALES_CLEARING),
    "REFUND": Posting(debit=CUSTOMER_REFUNDS, credit=PSP_CLEARING),
    "CHARGEBACK": Posting(debit=CHARGEBACK_LOSS, credit=PSP_CLEARING),
}


def accounts_by_event_type(side: str) -> dict[str, str]:
    """Map each event type to its account code on the given side, ``debit`` or ``credit``."""
    return {
        event_type: getattr(posting, side)
        for event_type, posting in EVENT_POSTINGS.items()
    }
