"""API keys that are probably shared or stolen, told by where they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.geo import haversine_km, round_half_up
from linkpulse.operators.traffic import geolocate


def find_leaked_keys(users: DataFrame, requests: DataFrame, geo_ips: DataFrame, min_km: int = 500, max_kmh: float = 1000.0) -> DataFrame:
    """Accounts whose key was used from two places too far apart for the time between.

    Each located request of a key is compared with the one before it. A busy key is cut
    into hours, each sorted by itself; only the last request of an hour is handed on to
    the next hour in which the key was used.
    """
    known = users.where("api_key <> ''").select("api_key").distinct()
    located = geolocate(requests.join(known, "api_key", "left_semi"), geo_ips).where("lat <> 0 AND lon <> 0")
    place = F.struct("requested_at", "request_id", "lat", "lon")
    used = located.select("api_key", "ip", F.date_trunc("hour", "requested_at").alias("hour"), place.alias("place"))
    in_hour = Window.partitionBy("api_key", "hour").orderBy("place.requested_at", "place.request_id")
    by_hour = used.groupBy("api_key", "hour").agg(F.max("place").alias("last"))
    handed_on = by_hour.select("api_key", "hour", F.lag("last").over(Window.partitionBy("api_key").orderBy("hour")).alias("handed_on"))
    pairs = used.withColumn("in_hour", F.lag("place").over(in_hour)).join(handed_on, ["api_key", "hour"])
    before, now = F.coalesce("in_hour", "handed_on"), F.col("place")

    km = round_half_up(haversine_km(before["lat"], before["lon"], now["lat"], now["lon"])).cast("int")
    hours = (F.unix_micros(now["requested_at"]) - F.unix_micros(before["requested_at"])) / 3.6e9
    compared = pairs.select("api_key", "ip", now["requested_at"].alias("at"), km.alias("km"), hours.alias("hours"))
    jump = (F.col("km") >= min_km) & (F.col("km") > max_kmh * F.col("hours"))
    by_address = compared.groupBy("api_key", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(jump).alias("jumps"), F.max(F.when(jump, F.col("km"))).alias("km"), F.min(F.when(jump, F.col("at"))).alias("at")
    )
    by_key = by_address.groupBy("api_key").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("addresses"), F.sum("jumps").alias("jumps"),
        F.max("km").alias("farthest_km"), F.min("at").alias("first_jump_at"),
    )
    return users.join(by_key.where("jumps > 0"), "api_key").select("id", "requests", "addresses", "jumps", "farthest_km", "first_jump_at")
