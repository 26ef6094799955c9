"""A layered data store for economic time series, built with Spark."""

__version__ = "0.1.0"
