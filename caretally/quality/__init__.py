"""Audits of every layer: check suites, column tests, monitoring and reconciliation."""
