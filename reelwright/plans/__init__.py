"""Spark jobs, grouped by domain.

A job is called as ``job(spark, source, **options)`` and returns its result as a DataFrame. Jobs
that write tables take a ``warehouse`` or a ``serving`` store and default to a scratch warehouse.
Each domain's ``sql`` module provides equivalent DuckDB queries for the tests.

A few jobs simulate an incremental job from scratch, including an interruption or a replayed batch.
Their docstrings name the job to schedule instead.
"""
