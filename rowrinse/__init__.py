"""Config-driven ETL and data cleansing for card transactions, on Apache Spark."""

__version__ = "0.1.0"
