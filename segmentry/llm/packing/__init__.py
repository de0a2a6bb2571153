"""Pack documents into training sequences of multiple context sizes."""
