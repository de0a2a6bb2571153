"""Jobs that produce the data for the staff dashboard pages."""
