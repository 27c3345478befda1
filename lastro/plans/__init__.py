"""Pipelines that load records from the raw layer into the trusted and refined layers."""
