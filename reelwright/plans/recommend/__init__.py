"""Recommendation jobs that combine tag, catalog and rating data."""
