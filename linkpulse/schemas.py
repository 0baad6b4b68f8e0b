"""Declared schemas of every store and input the library reads or writes.

Schemas are never inferred: a store that does not exist yet reads as an empty
DataFrame of its declared schema, and untrusted JSON is decoded against the
event layout below.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(
    ("id", LongType()),
    ("email", StringType()),
    ("api_key", StringType()),
    ("created_at", TimestampType()),
)

LINKS = _struct(
    ("id", LongType()),
    ("short_code", StringType()),
    ("original_url", StringType()),
    ("user_id", LongType()),
    ("is_active", BooleanType()),
    ("expires_at", TimestampType()),
    ("created_at", TimestampType()),
)

HEADER = _struct(("key", StringType()), ("value", BinaryType()))

CLICK_MESSAGES = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
    ("headers", ArrayType(HEADER)),
)

# Columns of a stored click fact, in storage order (without the partition column).
FACT_COLUMNS = [
    "short_code",
    "original_url",
    "ip_address",
    "user_agent",
    "referrer",
    "device_type",
    "country",
    "city",
    "lat",
    "lon",
    "clicked_at",
    "cache_hit",
    "node_id",
    "region_id",
]

CLICK_FACTS = _struct(
    ("short_code", StringType()),
    ("original_url", StringType()),
    ("ip_address", StringType()),
    ("user_agent", StringType()),
    ("referrer", StringType()),
    ("device_type", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("clicked_at", TimestampType()),
    ("cache_hit", IntegerType()),
    ("node_id", StringType()),
    ("region_id", StringType()),
    ("click_month", IntegerType()),
)

MINUTE_ROLLUP = _struct(
    ("short_code", StringType()),
    ("minute", TimestampType()),
    ("click_count", LongType()),
    ("cache_hits", LongType()),
)

REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("route", StringType()),
    ("short_code", StringType()),
    ("x_forwarded_for", StringType()),
    ("x_real_ip", StringType()),
    ("cf_connecting_ip", StringType()),
    ("api_key", StringType()),
    ("user_agent", StringType()),
    ("referer", StringType()),
    ("source", StringType()),
)

LINK_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("body", StringType()),
)

GEO_IPS = _struct(
    ("ip", StringType()),
    ("country", StringType()),
    ("country_code", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("isp", StringType()),
)

REGIONS = _struct(
    ("position", IntegerType()),
    ("id", StringType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("endpoint", StringType()),
    ("flag", StringType()),
)

COUNTRY_REGIONS = _struct(("country_code", StringType()), ("region_id", StringType()))

NODES = _struct(("node_id", StringType()), ("address", StringType()), ("state", StringType()))

RESPONSES = _struct(("request_id", LongType()), ("duration_us", LongType()), ("server_error", BooleanType()))

TABLES = {
    "users": USERS,
    "links": LINKS,
    "click_messages": CLICK_MESSAGES,
    "click_facts": CLICK_FACTS,
    "requests": REQUESTS,
    "link_requests": LINK_REQUESTS,
    "responses": RESPONSES,
    "geo_ips": GEO_IPS,
    "regions": REGIONS,
    "country_regions": COUNTRY_REGIONS,
    "nodes": NODES,
}

# The 14-field click event published for every served redirect.
CLICK_EVENT_FIELDS = [
    "shortCode",
    "originalUrl",
    "ipAddress",
    "userAgent",
    "referrer",
    "deviceType",
    "country",
    "city",
    "lat",
    "lon",
    "clickedAt",
    "cacheHit",
    "nodeId",
    "regionId",
]
