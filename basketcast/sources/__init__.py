"""Readers for input tables and writers for job outputs, on any Spark-supported file system."""
