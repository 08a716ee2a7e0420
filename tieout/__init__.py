"""Reconcile multi-currency payments across billing, payment provider, bank and ledger data with Apache Spark."""

from tieout.plans.books import Books
from tieout.policy import Period, Policy, Terms
from tieout.session import configure, start_session

__all__ = ["Books", "Period", "Policy", "Terms", "configure", "start_session"]
