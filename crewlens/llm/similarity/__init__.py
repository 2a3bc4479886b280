"""Exact near-duplicate joins for texts and embeddings, built on a shared pivot-based metric join."""
