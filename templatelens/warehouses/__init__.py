"""Reconciliation of an old warehouse (the left side) with the new one (the right side)."""
