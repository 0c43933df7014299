"""Similarity joins and nearest-neighbor searches.

All operators use the same column names: ``id`` and ``other_id`` identify a pair, and ``score``
holds its value. Top-k results add a 1-based ``rank``, with ties going to the smaller ``other_id``.
"""
