"""A PySpark medallion lake for wedding receptions and village weather forecasts."""

__version__ = "0.2.0"
