"""Test helper for measuring how many rows a query scans from Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame, path_part: str) -> int:
    """Run the query and count the rows output by Parquet scans of matching paths, before any post-scan filters."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        query_df = df.select("*")
        query_df.collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan
        for scan in scans
        if path_part in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)
