"""Jobs that load uploaded CSV files, merge them into stored tables and export tables as CSV."""
