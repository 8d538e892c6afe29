"""Read-only analyses of journeys, attribution credit, spend and data quality.

Each analysis is a DataFrame transformation with a ``(spark, data_dir)`` wrapper that runs it on a data directory.
"""
