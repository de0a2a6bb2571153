"""Batch jobs. Each takes a Spark session and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job defines its expected result in plain SQL; the tests check that the two match.
"""
