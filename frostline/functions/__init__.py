"""Column expressions: business rules, time arithmetic and the wire format.

All expressions use Spark built-in functions, so they work in both batch and streaming queries.
"""
