"""Match billing, provider, bank and ledger records and compute match counts, amount differences and delays.

Pass/fail rules are applied separately, in :mod:`tieout.operators.controls`.

Each ``with_*`` function adds columns to its input and preserves its grain: the many side is aggregated
before the join, so even a payout with a third of all items is joined as one row. The large child tables
(items, attempts, bank and journal lines) are read in their raw source schema and summed in integer minor
units, which is much cheaper than summing decimals.
"""
