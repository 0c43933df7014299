"""Operators that turn crawled documents into training data for language models.

Row-wise operators add columns to their input, overwriting columns of the same name. Cross-row
operators use an integer id as the key: they drop rows with a null id and deduplicate rows that
share an id (``tables.deduplicate_by_key``).
"""
