"""Course recommendation: the hybrid recommender, its input signals, evaluation metrics and challenger models."""
