"""Trained models: matrix factorization, cross-occurrence, PCA and the ranker."""
