"""trendstar: a PySpark warehouse for daily regional trending-video charts.

The library turns captured chart-service responses and landed chart files into
a star schema (type-2 channel history, publish-minute dimension, chart
placement fact) and answers analytical, data-quality and streaming questions
over the landed data.  Every job is a DataFrame plan; nothing passes rows
through the Spark driver.
"""

__all__ = ["session", "tables", "schemas"]
