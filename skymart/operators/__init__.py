"""Reusable DataFrame transformations for the jobs in ``plans`` and ``streaming``."""
