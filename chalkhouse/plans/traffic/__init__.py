"""Batch analyses of the stored page views."""
