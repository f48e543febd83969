"""tokenpulse: web analytics for token-sale websites on Apache Spark.

Clickstream, registration and conversion events are landed from message
topics, validated, deduplicated and enriched, then rolled up into windowed
traffic metrics, funnels, revenue reports, alerts and dashboard panels.
Every operator is a function from DataFrames to a DataFrame, so the same
code serves batch jobs, Structured Streaming micro-batches and SQL views.
"""

__version__ = "0.1.0"
