"""Streaming jobs. Each streams a table's files, updates its output tables and returns the main one.

By default a job processes all available data and stops. When restarted with the same ``output_dir``, it resumes
from its checkpoint without losing or duplicating rows. No job uses a watermark, because purchases can arrive
months late and must still be counted.
"""
