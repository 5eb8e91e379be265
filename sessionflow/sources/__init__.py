"""Readers for the transaction, ledger, topic and session tables."""
