"""A data warehouse for proof-of-stake chain telemetry, built and updated with Spark."""

__version__ = "0.1.0"
