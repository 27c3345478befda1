"""Synthetic test data and helpers for comparing results."""
