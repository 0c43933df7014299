"""Article text extraction from crawled HTML."""
