"""Readers and writers for raw feeds, landing files, warehouse tables, exports and databases."""
