"""Batch jobs: each reads its inputs, composes operators and writes or returns a result."""
