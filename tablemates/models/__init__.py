"""Clustering, projection and prediction. All models are deterministic across runs."""
