"""Batch jobs and reports, with one package per subject area.

A query is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is anything that
``skymart.sources.catalog.open_tables`` accepts. Queries that write take an optional ``target`` directory; without
one they do a dry run in the shared scratch directory and leave the source unchanged.

Each package's ``sql`` module contains the DuckDB reference queries that the tests compare results against.
"""
