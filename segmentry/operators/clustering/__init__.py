"""Learner segmentation: feature scaling, clustering, segment naming and evaluation metrics."""
