"""Jobs that explore and audit the input tables."""
