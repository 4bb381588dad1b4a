"""Shopper-behaviour features and next-day purchase forecasts on Apache Spark.

``functions`` holds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and
writes tables, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""
