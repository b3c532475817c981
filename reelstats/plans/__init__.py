"""Batch analyses as DataFrame transformations; `queries` runs them on a data directory."""
