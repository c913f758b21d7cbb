"""Sinks: CSV reports, delimited and gzip daily files, result tables, JDBC."""
