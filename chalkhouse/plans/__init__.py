"""Batch jobs: loads, wide tables, payment history, reports, analyses and the daily pipeline."""
