"""Score document quality using rule-based statistics and a model of graded ratings."""
