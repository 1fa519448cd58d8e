"""shelfwatch: a Spark-native price and stock monitor for a marketplace catalog.

The library turns fetched product, category and listing documents into
normalised catalog tables, records every price and stock change, computes
statistics, daily trends and anomalies, decides which products to crawl next,
matches price drops against users' alerts with a cooldown, and maintains a
notification inbox.  Every operator is a function from DataFrames to
DataFrames; the streaming jobs in ``shelfwatch.streaming`` reuse the same
functions inside Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
