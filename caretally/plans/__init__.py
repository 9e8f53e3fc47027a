"""Batch jobs that build and maintain warehouse tables. Each is safe to interrupt and rerun."""
