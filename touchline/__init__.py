"""Multi-touch marketing attribution on Apache Spark.

From sessions, orders and ad costs, the library builds each order's customer journey, attributes the order to the
sessions in that journey, and reports cost and attributed revenue per channel.
"""

__version__ = "0.1.0"
