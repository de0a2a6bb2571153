"""Learner segmentation, course recommendation and platform analytics on Apache Spark."""

__version__ = "0.1.0"
