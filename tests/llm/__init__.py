"""Tests for the corpus operators, using reference implementations, round trips or holdout data."""
