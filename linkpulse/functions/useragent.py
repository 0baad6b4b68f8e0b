"""Ordered substring rules that label a user agent with device, browser and OS.

Matching is on the lower-cased text and the first matching rule wins. The
service applies two device profiles: the consumer's, used for stored facts,
and the producer's, used for the published event.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device markers of the consumer profile, in rule order.
BOT_MARKERS = ["bot", "crawl", "spider", "slurp", "wget", "curl", "python", "go-http"]
MOBILE_MARKERS = ["mobile", "android", "iphone", "ipad", "ipod", "windows phone"]

# Device markers of the producer profile, in rule order.
PRODUCER_BOT_MARKERS = ["bot", "crawl", "spider", "slurp", "wget", "curl"]
PRODUCER_MOBILE_MARKERS = ["mobile", "android", "iphone", "ipad", "ipod"]


def _any(text: Column, markers) -> Column:
    return reduce(lambda acc, m: acc | text.contains(m), markers[1:], text.contains(markers[0]))


def _device(ua: Column, bots, mobiles) -> Column:
    text = F.lower(ua)
    return (
        F.when(_any(text, bots), F.lit("bot"))
        .when(_any(text, mobiles), F.lit("mobile"))
        .otherwise(F.lit("desktop"))
    )


def device_type(ua: Column) -> Column:
    """Consumer-side device label: bot, mobile or desktop."""
    return _device(ua, BOT_MARKERS, MOBILE_MARKERS)


def producer_device_type(ua: Column) -> Column:
    """Producer-side device label, which lacks three of the consumer's markers."""
    return _device(ua, PRODUCER_BOT_MARKERS, PRODUCER_MOBILE_MARKERS)


def browser(ua: Column) -> Column:
    text = F.lower(ua)
    return (
        F.when(text.contains("chrome") & ~text.contains("edg"), F.lit("Chrome"))
        .when(text.contains("firefox"), F.lit("Firefox"))
        .when(text.contains("safari") & ~text.contains("chrome"), F.lit("Safari"))
        .when(text.contains("edg"), F.lit("Edge"))
        .otherwise(F.lit("Other"))
    )


def operating_system(ua: Column) -> Column:
    """OS label. The rule order labels typical iPhones macOS and Android phones Linux."""
    text = F.lower(ua)
    return (
        F.when(text.contains("windows"), F.lit("Windows"))
        .when(text.contains("mac"), F.lit("macOS"))
        .when(text.contains("linux"), F.lit("Linux"))
        .when(text.contains("android"), F.lit("Android"))
        .when(text.contains("ios") | text.contains("iphone"), F.lit("iOS"))
        .otherwise(F.lit("Other"))
    )
