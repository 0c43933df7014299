"""Fitted models stored as regular tables."""
