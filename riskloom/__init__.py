"""Credit-default features, models and reports on Apache Spark."""

__version__ = "0.1.0"
