"""Forecast of each serving region's hourly clicks, to plan capacity ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.timeutil import MICROS_PER_HOUR, latest_micros, to_micros, ts_literal

HORIZON_HOURS = 168
HALF_LIFE_DAYS = 28.0  # after which an hour's clicks count half as much
WEEKDAY_PRIOR = 200.0  # clicks' worth of belief that all days of the week are alike


def forecast_region_load(facts: DataFrame, as_of=None, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Expected clicks of every region for each of the ``horizon`` hours from ``as_of`` on.

    The forecast is the region's mean for that hour of the day, recent weeks counting
    more, times a factor for the day of the week. The factor is held close to one until
    there are enough clicks to tell. Only clicks before ``as_of`` are used, by default the
    full hour that lies ``horizon`` hours before that of the latest click. ``clicks``
    has what happened, null for hours after the latest click. A table without earlier
    clicks gives no rows.

    Clicks are counted per region and hour first; all that follows is as small as that.
    """
    latest = latest_micros(facts, "clicked_at") or 0
    latest_hour = latest // MICROS_PER_HOUR * MICROS_PER_HOUR
    start = latest_hour - horizon * MICROS_PER_HOUR if as_of is None else to_micros(as_of)
    if start % MICROS_PER_HOUR:
        raise ValueError("as_of must be a full hour")
    end = start + (horizon - 1) * MICROS_PER_HOUR
    as_of_time = ts_literal(start)

    hourly = (
        facts.where(F.col("clicked_at") < ts_literal(end + MICROS_PER_HOUR))
        .groupBy("region_id", F.date_trunc("hour", "clicked_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    past = hourly.where(F.col("hour") < as_of_time)
    # Every region's history begins with the table's first hour.
    first = past.agg(F.min(F.unix_micros("hour"))).first()[0]
    hours = F.explode(F.sequence(ts_literal(start if first is None else first), ts_literal(end), F.expr("INTERVAL 1 HOUR")))
    spine = past.select("region_id").distinct().select("region_id", hours.alias("hour"))
    age_days = (F.lit(start) - F.unix_micros("hour")) / (24.0 * MICROS_PER_HOUR)
    rows = (
        spine.join(hourly, ["region_id", "hour"], "left")
        .fillna(0, ["n"])
        .withColumn("weight", F.when(F.col("hour") < as_of_time, F.pow(F.lit(0.5), age_days / HALF_LIFE_DAYS)))
    )

    def over(part):
        window = Window.partitionBy("region_id", part)
        return lambda value: F.coalesce(F.sum(F.col("weight") * value).over(window), F.lit(0.0))

    same_hour, same_day = over(F.hour("hour")), over(F.dayofweek("hour"))
    rows = rows.withColumn("usual", same_hour(F.col("n")) / F.greatest(same_hour(F.lit(1.0)), F.lit(1e-9)))
    weekday = (same_day(F.col("n")) + WEEKDAY_PRIOR) / (same_day(F.col("usual")) + WEEKDAY_PRIOR)
    return rows.withColumn("expected_clicks", F.col("usual") * weekday).where(F.col("hour") >= as_of_time).select(
        "region_id", "hour", "expected_clicks", F.when(F.col("hour") <= ts_literal(latest_hour), F.col("n")).alias("clicks")
    )
