"""Near-duplicate detection: group documents by the Jaccard similarity of their word shingle sets."""
