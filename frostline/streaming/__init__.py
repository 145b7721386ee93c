"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Readings can arrive days late and must never be dropped, so watermarks cannot be used to close
windows. The resulting unbounded state is stored in the output table itself, and the cost of each
micro-batch scales with the batch rather than the full history.

The tables and writers accept any streaming DataFrame and support any trigger. Jobs stream their
input directly from its source location. They process the available data and return the stored
result, or run until stopped if `keep_running` is set.
"""
