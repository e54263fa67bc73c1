"""Batch jobs that read tables, write tables and report their results."""
