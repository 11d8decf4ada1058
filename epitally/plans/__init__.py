"""Batch jobs: each reads a source, applies the operators and writes tables."""
