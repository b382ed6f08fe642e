"""Ingestion of CSV feeds and source databases into the yearly staging tables, with related audits."""
