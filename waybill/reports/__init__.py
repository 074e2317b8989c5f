"""Read-only reports and audits, implemented as DataFrame transformations.

A `raw` parameter accepts rows from either or both raw logs; the `event_type` column identifies
the stream.
"""
