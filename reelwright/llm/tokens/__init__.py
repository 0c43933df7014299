"""Tokenization, token counting, and sequence packing for training."""
