"""Batch jobs that write tables and files.

Each job takes DataFrames and a target ``Warehouse``. A companion ``(spark, data_dir)`` entry point runs the job once on
a data directory, using a scratch warehouse, and returns the written output.
"""
