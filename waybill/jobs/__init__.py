"""Batch jobs. Each reads from a warehouse, applies the plans and commits the result atomically."""
