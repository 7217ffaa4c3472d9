"""Spark jobs for tariff-code search, seat billing and media delivery logs."""

__version__ = "0.1.0"
