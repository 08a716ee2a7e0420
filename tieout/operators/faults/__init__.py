"""Validate the controls by injecting known faults into a copy of real source tables."""
