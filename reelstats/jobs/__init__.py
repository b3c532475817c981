"""Batch jobs that write output: text reports, typed loads, table merges and wide tables."""
