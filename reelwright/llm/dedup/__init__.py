"""Text deduplication: exact duplicates, near-duplicates and repeated passages."""
