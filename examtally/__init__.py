"""Load, validate and report on national school exam results with Apache Spark."""

__version__ = "0.1.0"
