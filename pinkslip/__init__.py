"""Load, clean, analyse and report layoff events with PySpark."""

__version__ = "0.2.0"
