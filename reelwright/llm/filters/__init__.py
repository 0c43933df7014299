"""Document scoring models for language detection and toxicity."""
