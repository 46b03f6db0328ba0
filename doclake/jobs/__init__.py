"""End-to-end jobs that read a source, write tables and report their results."""
