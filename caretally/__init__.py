"""Clinical productivity reporting and data quality on Apache Spark."""

__version__ = "0.1.0"
