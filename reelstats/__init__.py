"""Movie-rating reports, analyses, streams and models as PySpark jobs."""

__version__ = "0.1.0"
