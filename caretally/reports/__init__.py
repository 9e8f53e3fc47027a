"""Reporting tables for dashboards and compensation reviews."""
