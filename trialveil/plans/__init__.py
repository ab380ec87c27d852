"""Batch jobs: each reads named tables, applies operators, writes its outputs and returns a result.

``source`` and ``target`` are directories or table stores. Without a ``target``, a job writes to a
new directory in the shared scratch space.

Each ``*_sql`` module defines DuckDB reference queries for the corresponding jobs. Jobs never run
these queries; the tests compare their results with the job output.
"""
