"""Predefined queries over the plant's tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that
write or stream return the data they wrote. Unless given a path, they use a new directory under
``spark.checkpoint.dir``.

A *series* is one metric of one device. Unless documented otherwise, queries use readings that
have a timestamp, a device, a metric and a finite value, including late and resent readings.
"""
