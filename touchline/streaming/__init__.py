"""Structured Streaming jobs that update tables as feed deliveries and scorer responses arrive.

No job uses a watermark, because corrections can arrive months late and must still be applied. Results are independent
of arrival order and micro-batch boundaries, and restarting on the same warehouse neither loses nor duplicates data.

Each job takes streaming DataFrames and a ``Warehouse`` and returns its active queries. A companion function taking
``(spark, data_dir)`` replays a data directory's feeds through the job and returns the final table.
"""
