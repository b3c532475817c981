"""Structured Streaming jobs over incoming ratings.

Ratings can arrive years late and must still be counted, so no job sets a watermark. Every job
resumes from its checkpoint, and its result is independent of micro-batch boundaries.
"""
