"""Idempotent batch jobs that read tables from a store, apply operators and write the results."""
