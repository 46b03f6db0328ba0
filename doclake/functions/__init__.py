"""Scalar expressions for document value kinds and type tags, JSON and CSV text, and UTC dates."""
