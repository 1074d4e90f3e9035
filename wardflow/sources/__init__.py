"""Readers for the clinical source tables, the roster and the ledger."""
