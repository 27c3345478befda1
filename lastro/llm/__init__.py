"""Operators that turn a table of documents into training data for language models.

Unless otherwise documented, ``docs`` has an integer ``doc_id`` column and a string ``text`` column.
Null text is treated as an empty string, and other columns are either ignored or passed through.
"""
