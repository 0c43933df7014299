"""Similarity search over pretrained dense item embeddings."""
