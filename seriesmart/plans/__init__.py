"""Batch jobs that read a warehouse, apply operators and write the result back."""
