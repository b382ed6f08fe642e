"""A flight data warehouse on Spark: stages CSV feeds by year, loads a star schema and builds reports."""

__version__ = "0.1.0"
