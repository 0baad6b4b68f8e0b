"""Client address precedence and the service's private-address text patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text prefixes and exact values the service treats as internal traffic.
PRIVATE_PATTERN = r"^(127\.|10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.|fc00:)"


def first_forwarded(x_forwarded_for: Column) -> Column:
    """First comma-separated entry of a forwarded-for list, white space stripped.

    An empty header stays ``''`` (it is not null), so it does not fall through.
    """
    first = F.substring_index(x_forwarded_for, ",", 1)
    return F.regexp_replace(first, r"^\s+|\s+$", "")


def click_ip(xff: Column, x_real_ip: Column) -> Column:
    return F.coalesce(first_forwarded(xff), x_real_ip, F.lit("127.0.0.1"))


def geo_ip(xff: Column, x_real_ip: Column, cf_connecting_ip: Column) -> Column:
    return F.coalesce(first_forwarded(xff), x_real_ip, cf_connecting_ip, F.lit("127.0.0.1"))


def quota_ip(xff: Column, x_real_ip: Column) -> Column:
    return F.coalesce(first_forwarded(xff), x_real_ip, F.lit("unknown"))


def probe_ip(ip: Column, xff: Column) -> Column:
    """The address of a routing test: one named outright, else the header as it is, all hops included."""
    return F.coalesce(ip, xff, F.lit("127.0.0.1"))


def is_private(ip: Column) -> Column:
    """Text match, not address arithmetic: ``fd00::1`` and ``169.254.0.1`` are public."""
    return F.coalesce(
        ip.rlike(PRIVATE_PATTERN) | (ip == "::1") | (F.lower(ip) == "unknown"),
        F.lit(False),
    )
