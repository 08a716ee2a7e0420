"""Analyses of reconciled data that help Finance decide what to follow up on, renegotiate or audit."""
