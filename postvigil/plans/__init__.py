"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame."""
