"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations, and jobs that take `(spark, data_dir)`, read the
input tables and write or publish outputs as needed. Each package's `sql` module holds the
equivalent DuckDB reference queries, which the tests compare against.
"""
