"""Structured Streaming jobs for the pipeline.

State is stored in warehouse tables, and merges resolve conflicts by offset or timestamp, never by
read order. No event-time watermark is needed, and late-arriving rows are never dropped.
"""
