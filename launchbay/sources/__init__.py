"""Readers and writers: CSV, JSON, API responses, catalog tables, JDBC and HTTP."""
