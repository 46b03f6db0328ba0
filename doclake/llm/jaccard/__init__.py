"""Exact Jaccard similarity join over word shingles. Entry point: :mod:`doclake.llm.jaccard.join`."""
