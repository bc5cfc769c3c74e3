"""Readers for the ledger tables and for delivered CSV feeds."""
