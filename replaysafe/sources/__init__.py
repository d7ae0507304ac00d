"""Readers: landing folders and delivery logs, ledger tables, transaction logs."""
