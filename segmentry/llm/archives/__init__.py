"""Web archives: reading legacy ARC files, converting them to WARC, and reading WARC files."""
