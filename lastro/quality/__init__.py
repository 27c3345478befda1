"""Data quality checks and profiling for the source feeds and the warehouse."""
