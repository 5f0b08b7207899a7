"""Readers and writers for Parquet tables, landed workbooks, JSON Lines and fetched value grids."""

from pyspark import cloudpickle
