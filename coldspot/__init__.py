"""Spark ETL and analytics for gas prices, gas storage and heating demand, from raw feeds to a star schema."""

__version__ = "0.1.0"
