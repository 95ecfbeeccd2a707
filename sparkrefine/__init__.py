"""PySpark jobs that transform batch extracts and scraped records into analysis-ready tables."""

__version__ = "0.1.0"
