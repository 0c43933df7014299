"""Tag-based similarity between seasons."""
