"""Market-sentiment analytics on Spark DataFrames.

The package turns raw social posts, news headlines, exchange listings and daily
price files into tagged, scored texts, business-day price series and daily
signals for every ticker at once. Sub-packages:

- ``sources``: parsers and validators for the raw line tables, and writers.
- ``functions``: column expressions for text cleaning and sentence sentiment.
- ``operators``: mention tagging, time series, signals, post archive work.
- ``plans``: end-to-end jobs over a folder of input tables.
- ``streaming``: Structured Streaming ingest jobs.
"""

__all__ = ["session", "tables"]
