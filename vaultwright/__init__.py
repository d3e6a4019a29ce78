"""A Data Vault warehouse for retail sales, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
