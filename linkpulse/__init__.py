"""Spark-native short-link and clickstream analytics.

Every operator is a plain function from DataFrames to DataFrames. Batch and
Structured Streaming jobs share the same column expressions, so a click is
decoded, enriched and rolled up the same way whether it arrives in a nightly
backfill or in a five-second micro-batch.
"""

__version__ = "0.1.0"
