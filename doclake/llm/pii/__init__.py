"""PII detection and masking. See :mod:`doclake.llm.pii.detection` for the entry points."""
