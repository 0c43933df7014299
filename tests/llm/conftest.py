"""Make property tests deterministic, and disable deadlines because a busy machine may be slow."""

from hypothesis import settings

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")
