"""eventlens: event-stream analytics on Apache Spark.

Trending items over sliding windows, per-sensor window minima, running word
counts, keyed alerts, threshold routing and late-data handling, as DataFrame
operators that run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
