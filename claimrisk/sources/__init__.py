"""Readers and writers for typed tables, CSV deliveries, job output and scratch space."""
