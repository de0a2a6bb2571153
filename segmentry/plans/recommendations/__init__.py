"""Jobs that generate and evaluate course recommendations."""
