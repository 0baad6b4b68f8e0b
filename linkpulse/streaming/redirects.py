"""Redirect decisions over the request log read as a stream.

Requests are joined to static snapshots of the registry and the geolocation
table (stream-static left joins); no state is kept, so a restart from the
checkpoint re-decides only the batch that had not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkpulse.operators import traffic


def redirect_outcome_stream(requests_stream: DataFrame, links, geo_ips, regions, country_regions, current_region=traffic.DEFAULT_REGION) -> DataFrame:
    """Streaming DataFrame of ``request_id, status, location, link_id`` per redirect request."""
    return traffic.resolve_redirects(requests_stream, links, geo_ips, regions, country_regions, current_region)


def start_redirect_outcomes(outcomes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append decided outcomes to a Parquet sink (exactly once through the file sink log)."""
    trigger = trigger or {"processingTime": "5 seconds"}
    return (
        outcomes.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def click_record_publisher(path: str, links, geo_ips, regions, country_regions, current_region=traffic.DEFAULT_REGION, node_id=traffic.DEFAULT_NODE):
    """A callback that turns admitted requests into click records for served redirects.

    Records of one micro-batch go under their own ``batch_id`` folder
    (overwritten on retry). Read by their place in the topic, records of the same
    link keep their time order within and across batches.
    """
    from pyspark.sql import functions as F

    from linkpulse.sources import stores

    def publish(admitted: DataFrame, batch_id: int) -> None:
        served = traffic.resolve(admitted, links, geo_ips, regions, country_regions, current_region).where(
            F.col("status") == 301
        )
        events = served.select("request_id", "requested_at", *traffic.click_event_columns(served, node_id, current_region))
        records = stores.click_records(events, ["requested_at", "request_id"])
        stores.write_click_records(records, path, ["requested_at", "request_id"], batch_id)

    return publish
