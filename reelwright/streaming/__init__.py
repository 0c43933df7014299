"""Streaming versions of the ingestion and counting jobs, fed by files in a landing zone.

The crawler may deliver documents days late, so streams use no watermark, to avoid dropping them.
"""
