"""Continuous ingestion with Structured Streaming.

Finance records can arrive months late and must never be dropped, so no stream sets a watermark.
Streaming state is kept in warehouse tables, which can scale beyond the limits of a state store.
"""
