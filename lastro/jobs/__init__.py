"""Job entry points. Each takes a session and a directory of raw tables, and returns a DataFrame.

The directory contains one ``<table>.parquet`` per feed. Jobs that write tables accept a warehouse
``root``; without one they use a temporary directory that lasts until the application ends. Jobs use
their warehouse's calendar, falling back to the default calendar.
"""
