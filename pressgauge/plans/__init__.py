"""Batch jobs. Each takes a SparkSession, a data directory and optional settings, and returns a DataFrame."""
