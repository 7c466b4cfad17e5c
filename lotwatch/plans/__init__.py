"""Batch jobs that read inputs, apply operators and commit the results to a store."""
