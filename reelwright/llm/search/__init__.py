"""Nearest-neighbor search over document embeddings."""
