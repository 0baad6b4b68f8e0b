"""Event-time windows with watermarks, for consumers that prefer bounded state.

The default rollups (``streaming.ingest``) count every late click in its own
minute by writing additive partials. These alternatives keep only open
windows in state: a click later than the watermark is dropped, so they trade
completeness for memory that stays flat however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_minute_counts(facts: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Clicks and cache hits per link per minute, with state bounded by the watermark."""
    return (
        facts.withWatermark("clicked_at", watermark)
        .groupBy("short_code", F.window("clicked_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("click_count"), F.sum("cache_hit").cast("bigint").alias("cache_hits"))
        .select("short_code", F.col("w.start").alias("minute"), "click_count", "cache_hits")
    )


def sliding_click_rate(events: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Clicks per link in 60-second windows sliding every 3 seconds; a tick is the window end."""
    return (
        events.withWatermark("clicked_at", watermark)
        .groupBy("short_code", F.window("clicked_at", "60 seconds", "3 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("clicks_per_minute"))
        .select("short_code", F.col("w.end").alias("tick"), "clicks_per_minute")
    )
