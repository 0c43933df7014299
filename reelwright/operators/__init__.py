"""Reusable DataFrame transformations, independent of specific tables or jobs."""
