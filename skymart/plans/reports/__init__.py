"""Warehouse reports: the nine standard reports, plus detailed airline, airport, route and flight analyses."""
