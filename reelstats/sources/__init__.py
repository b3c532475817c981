"""Readers and writers for stored tables, text deliveries, job outputs and mutable tables."""
