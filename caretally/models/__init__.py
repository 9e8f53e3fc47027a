"""Transformations from raw tables through staging to marts."""
