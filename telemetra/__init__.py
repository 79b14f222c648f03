"""Sensor telemetry analytics on Spark.

Temperature and oil-quality readings, from typed feeds or raw text logs, are
turned into running means, deviation alerts, daily reports and sustained-rise
alerts, on tables and on streams, with the DataFrame, SQL and Structured
Streaming APIs.
"""

__version__ = "0.1.0"
