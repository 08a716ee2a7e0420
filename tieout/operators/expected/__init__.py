"""Derive expected billing, payouts and ledger postings, and compare them with the actual records.

Derived IDs are built deterministically from the source rows' keys and need no global counter. This lets a rerun
identify the rows it has already written.
"""
