"""Readers and writers for input tables, text deliveries, reports and stored tables."""
