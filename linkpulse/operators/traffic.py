"""The redirect path as set-based jobs over a request log.

Client address, private-traffic flag, geolocation, region choice, link lookup
and outcome are column expressions plus equi-joins, so the same functions run
over a batch log or a request stream joined to static snapshots.

The serving regions are read once and become one literal, so ranking them needs no
join. Every answer may list all regions, so their table has to fit into a row anyway.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions import netaddr, useragent
from linkpulse.functions.geo import haversine_km, round_half_up
from linkpulse.functions.timefmt import iso_millis_text

DEFAULT_REGION = "us-east"
DEFAULT_NODE = "node-1"
REGIONS_TYPE = "array<struct<id:string,position:int,lat:double,lon:double,endpoint:string>>"

# Values reported for private and unresolved addresses.
PRIVATE_GEO = {"country": "Local", "country_code": "LO"}
UNKNOWN_GEO = {"country": "Unknown", "country_code": "XX"}


def with_client_ips(requests: DataFrame) -> DataFrame:
    xff, real, cf = F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("cf_connecting_ip")
    return requests.withColumns(
        {
            "click_ip": netaddr.click_ip(xff, real),
            "geo_ip": netaddr.geo_ip(xff, real, cf),
            "quota_ip": netaddr.quota_ip(xff, real),
        }
    )


def resolve_client_ip(requests: DataFrame) -> DataFrame:
    """Client IP of every request under the click, geo and quota precedence profiles."""
    return with_client_ips(requests).select("request_id", "click_ip", "geo_ip", "quota_ip")


def flag_private_ips(requests: DataFrame) -> DataFrame:
    """Distinct geo addresses of the log, how many requests each has, and whether it is internal."""
    counted = with_client_ips(requests).groupBy(F.col("geo_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counted.select("ip", netaddr.is_private(F.col("ip")).alias("is_private"), "requests")


def geolocate(requests: DataFrame, geo_ips: DataFrame, ip: Column | None = None) -> DataFrame:
    """Requests with their geo address and location columns; no request is dropped.

    ``ip``, if given, is located instead of the address that the geo profile picks.
    A left equi-join on the exact IP text; private addresses take fixed values
    before the lookup result, misses take the unknown defaults.
    """
    located = with_client_ips(requests)
    if ip is not None:
        located = located.withColumn("geo_ip", ip)
    geo = geo_ips.select(
        F.col("ip").alias("geo_ip"),
        F.col("country").alias("_country"),
        F.col("country_code").alias("_country_code"),
        F.col("region").alias("_region"),
        F.col("city").alias("_city"),
        F.col("lat").alias("_lat"),
        F.col("lon").alias("_lon"),
        F.col("isp").alias("_isp"),
        F.lit(True).alias("_found"),
    )
    joined = located.join(geo, "geo_ip", "left")
    private = netaddr.is_private(F.col("geo_ip"))
    found = F.coalesce(F.col("_found"), F.lit(False))

    def pick(private_value, column, unknown_value):
        return F.when(private, F.lit(private_value)).when(found, F.col(column)).otherwise(F.lit(unknown_value))

    return joined.withColumns(
        {
            "ip": F.col("geo_ip"),
            "country": pick(PRIVATE_GEO["country"], "_country", UNKNOWN_GEO["country"]),
            "country_code": pick(PRIVATE_GEO["country_code"], "_country_code", UNKNOWN_GEO["country_code"]),
            "region": pick("Unknown", "_region", "Unknown"),
            "city": pick("Unknown", "_city", "Unknown"),
            "lat": pick(0.0, "_lat", 0.0).cast("double"),
            "lon": pick(0.0, "_lon", 0.0).cast("double"),
            "isp": pick("Unknown", "_isp", "Unknown"),
            "is_private": private,
        }
    ).drop("_country", "_country_code", "_region", "_city", "_lat", "_lon", "_isp", "_found")


GEO_COLUMNS = ["ip", "country", "country_code", "region", "city", "lat", "lon", "isp", "is_private"]


def geolocate_requests(requests: DataFrame, geo_ips: DataFrame) -> DataFrame:
    return geolocate(requests, geo_ips).select("request_id", *GEO_COLUMNS)


def regions_literal(regions: DataFrame) -> Column:
    """All regions in declaration order as one array literal."""
    names = ["id", "position", "lat", "lon", "endpoint"]
    rows = sorted((r.asDict() for r in regions.select(*names).collect()), key=lambda r: r["position"])
    return F.from_json(F.lit(json.dumps(rows)), REGIONS_TYPE)


def region_ranking(lat: Column, lon: Column, regions: Column) -> Column:
    """All regions as (region_id, distance_km), nearest first, ties by declaration position."""
    scored = F.transform(
        regions,
        lambda r: F.struct(
            round_half_up(haversine_km(lat, lon, r["lat"], r["lon"])).alias("distance_km"), r["position"].alias("position"), r["id"].alias("region_id")
        ),
    )
    return F.transform(F.array_sort(scored), lambda s: F.struct(s["region_id"].alias("region_id"), s["distance_km"].alias("distance_km")))


def nearest_region(geo_ips: DataFrame, regions: DataFrame) -> DataFrame:
    """Every geolocated address with all regions ranked by distance and the nearest one, null without regions."""
    ranking = region_ranking(F.col("lat"), F.col("lon"), regions_literal(regions))
    ranked = geo_ips.select("ip", ranking.alias("ranking"))
    nearest = F.get("ranking", F.lit(0))
    return ranked.select("ip", nearest["region_id"].alias("region_id"), nearest["distance_km"].alias("distance_km"), "ranking")


def route(geolocated: DataFrame, regions: DataFrame, country_regions: DataFrame, current_region: str = DEFAULT_REGION) -> DataFrame:
    """Add the chosen region, how it was chosen, its distance, ``is_current`` and endpoint.

    Private or unknown addresses stay local; mapped countries use the country
    map; only the rest pay for the distance ranking (``CASE`` is lazy).
    """
    declared = regions_literal(regions)
    by_country = country_regions.groupBy(F.col("country_code").alias("_mapped_country")).agg(F.min("region_id").alias("_mapped"))

    mapped = F.col("_mapped")
    known = F.exists(declared, lambda r: r["id"] == mapped)
    nearest = F.get(region_ranking(F.col("lat"), F.col("lon"), declared), F.lit(0))
    local = F.col("is_private") | (F.col("country_code") == "XX")
    region_id = (
        F.when(local, F.lit(current_region))
        .when(mapped.isNotNull(), F.when(known, mapped).otherwise(F.get(declared, F.lit(0))["id"]))
        .otherwise(nearest["region_id"])
    )
    decision = F.when(local, F.lit("local")).when(mapped.isNotNull(), F.lit("country")).otherwise(F.lit("nearest"))
    distance = F.when(local | mapped.isNotNull(), F.lit(0)).otherwise(nearest["distance_km"])
    out = geolocated.join(by_country, F.col("country_code") == F.col("_mapped_country"), "left").withColumns(
        {"region_id": region_id, "decision": decision, "distance_km": distance.cast("int")}
    )
    return out.withColumns(
        {
            "is_current": F.coalesce(F.col("region_id") == F.lit(current_region), F.lit(False)),
            "endpoint": F.get(F.filter(declared, lambda r: r["id"] == F.col("region_id")), F.lit(0))["endpoint"],
        }
    ).drop("_mapped_country", "_mapped")


def route_regions(requests, geo_ips, regions, country_regions, current_region: str = DEFAULT_REGION) -> DataFrame:
    routed = route(geolocate(requests, geo_ips), regions, country_regions, current_region)
    return routed.select("request_id", "region_id", "decision", "distance_km", "is_current", "endpoint")


def probe_routing(
    requests: DataFrame, geo_ips: DataFrame, regions: DataFrame, country_regions: DataFrame,
    ip: str | None = None, current_region: str = DEFAULT_REGION,
) -> DataFrame:
    """What the service's routing test would answer for every request.

    The test takes ``ip`` or the whole forwarded-for header as the address, and
    lists all regions: by distance where distance decided, else as declared.
    """
    address = netaddr.probe_ip(F.lit(ip).cast("string"), F.col("x_forwarded_for"))
    routed = route(geolocate(requests, geo_ips, address), regions, country_regions, current_region)
    rows = regions_literal(regions)
    declared = F.transform(rows, lambda r: F.struct(r["id"].alias("region_id"), F.lit(0).alias("distance_km")))
    by_distance = region_ranking(F.col("lat"), F.col("lon"), rows)
    listed = "array<struct<region_id:string,distance_km:int>>"
    return routed.select(
        "request_id", "ip", "country_code", "city", "lat", "lon", "is_private", "region_id", "distance_km", "is_current",
        F.when(~F.col("is_current"), F.col("endpoint")).alias("would_redirect_to"),
        F.when(F.col("decision") == "nearest", by_distance.cast(listed)).otherwise(declared.cast(listed)).alias("all_regions"),
    )


def region_traffic_share(requests, geo_ips, regions, country_regions) -> DataFrame:
    """How traffic splits across regions and how each choice was made."""
    routed = route(geolocate(requests, geo_ips), regions, country_regions)
    counted = routed.groupBy("region_id", "decision").agg(F.count(F.lit(1)).alias("requests"))
    from pyspark.sql import Window

    total = F.sum("requests").over(Window.partitionBy())
    return counted.select("region_id", "decision", "requests", (F.col("requests") / total).cast("double").alias("share"))


def unresolved_ips(requests: DataFrame, geo_ips: DataFrame) -> DataFrame:
    """Public client addresses with no geolocation row yet, with first and last sighting."""
    seen = with_client_ips(requests).where(~netaddr.is_private(F.col("geo_ip")))
    missing = seen.join(geo_ips.select(F.col("ip").alias("geo_ip")), "geo_ip", "left_anti")
    return missing.groupBy(F.col("geo_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )


def one_link_per_code(links: DataFrame) -> DataFrame:
    """The registry with at most one row per short code (the smallest id wins).

    Codes are unique in a healthy registry; this keeps lookups one-to-one even
    when a snapshot breaks that rule.
    """
    cols = [c for c in links.columns if c != "short_code"]
    picked = links.where(F.col("short_code").isNotNull()).groupBy("short_code").agg(
        F.min_by(F.struct(*cols), "id").alias("_l")
    )
    return picked.select("short_code", *[F.col("_l")[c].alias(c) for c in cols])


def resolve(requests, links, geo_ips, regions, country_regions, current_region: str = DEFAULT_REGION) -> DataFrame:
    """Redirect requests with routing, link lookup, ``status``, ``location`` and ``link_id``.

    Outcome order: 302 to another region (decided before any lookup), 404 for a
    missing or inactive link, 410 when the expiry is strictly before the request,
    else 301. The link lookup is a left equi-join on the exact code; a hot code
    is split by adaptive skew handling rather than salted by hand.
    """
    redirects = requests.where(F.col("route") == "redirect")
    routed = route(geolocate(redirects, geo_ips), regions, country_regions, current_region)
    # A key computed anew gives the registry an exchange of its own. Reusing that of
    # its aggregation would keep adaptive execution from splitting a hot code.
    link_side = one_link_per_code(links).select(
        F.concat("short_code", F.lit("")).alias("short_code"),
        F.col("id").alias("_link_id"),
        F.col("original_url").alias("_target"),
        F.col("is_active").alias("_active"),
        F.col("expires_at").alias("_expires_at"),
    )
    joined = routed.join(link_side, "short_code", "left")
    missing = F.col("_link_id").isNull() | ~F.coalesce(F.col("_active"), F.lit(False))
    expired = F.coalesce(F.col("_expires_at") < F.col("requested_at"), F.lit(False))
    status = (
        F.when(~F.col("is_current"), 302)
        .when(missing, 404)
        .when(expired, 410)
        .otherwise(301)
    )
    location = (
        F.when(status == 302, F.concat(F.col("endpoint"), F.lit("/"), F.col("short_code")))
        .when(status == 301, F.col("_target"))
    )
    link_id = F.when((status != 302) & F.col("_link_id").isNotNull(), F.col("_link_id"))
    return joined.withColumns({"status": status, "location": location, "link_id": link_id})


def resolve_redirects(requests, links, geo_ips, regions, country_regions, current_region: str = DEFAULT_REGION) -> DataFrame:
    return resolve(requests, links, geo_ips, regions, country_regions, current_region).select(
        "request_id", "status", "location", "link_id"
    )


def click_event_columns(resolved: DataFrame, node_id: str = DEFAULT_NODE, current_region: str = DEFAULT_REGION) -> list:
    """The 14 event fields of a served redirect, with the producer's device rules."""
    return [
        F.col("short_code").alias("shortCode"),
        F.col("_target").alias("originalUrl"),
        F.col("click_ip").alias("ipAddress"),
        F.coalesce("user_agent", F.lit("")).alias("userAgent"),
        F.col("referer").alias("referrer"),
        useragent.producer_device_type(F.coalesce("user_agent", F.lit(""))).alias("deviceType"),
        F.col("country_code").alias("country"),
        F.col("city"),
        F.col("lat"),
        F.col("lon"),
        iso_millis_text(F.col("requested_at")).alias("clickedAt"),
        F.coalesce(F.col("source") == "cache", F.lit(False)).alias("cacheHit"),
        F.lit(node_id).alias("nodeId"),
        F.lit(current_region).alias("regionId"),
    ]


def build_click_events(requests, links, geo_ips, regions, country_regions, node_id: str = DEFAULT_NODE, current_region: str = DEFAULT_REGION) -> DataFrame:
    """The click event of every served (301) redirect."""
    served = resolve(requests, links, geo_ips, regions, country_regions, current_region).where(F.col("status") == 301)
    return served.select("request_id", *click_event_columns(served, node_id, current_region))


# Reference SQL (DuckDB, tables registered as views under their names).

_IPS = r"""
SELECT *,
  coalesce(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), x_real_ip, '127.0.0.1') AS click_ip,
  coalesce(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), x_real_ip, cf_connecting_ip, '127.0.0.1') AS geo_ip,
  coalesce(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), x_real_ip, 'unknown') AS quota_ip
FROM requests
"""

_PRIVATE = r"""coalesce(regexp_matches({ip}, '^(127\.|10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.|fc00:)')
  OR {ip} = '::1' OR lower({ip}) = 'unknown', false)"""

RESOLVE_CLIENT_IP_SQL = f"SELECT request_id, click_ip, geo_ip, quota_ip FROM ({_IPS})"

FLAG_PRIVATE_IPS_SQL = f"""
SELECT geo_ip AS ip, {_PRIVATE.format(ip='geo_ip')} AS is_private, count(*)::BIGINT AS requests
FROM ({_IPS}) GROUP BY geo_ip
"""

_GEO = f"""
SELECT r.*, r.geo_ip AS ip, {_PRIVATE.format(ip='r.geo_ip')} AS is_private,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 'Local' WHEN g.ip IS NOT NULL THEN g.country ELSE 'Unknown' END AS country,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 'LO' WHEN g.ip IS NOT NULL THEN g.country_code ELSE 'XX' END AS country_code,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 'Unknown' WHEN g.ip IS NOT NULL THEN g.region ELSE 'Unknown' END AS region,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 'Unknown' WHEN g.ip IS NOT NULL THEN g.city ELSE 'Unknown' END AS city,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 0.0 WHEN g.ip IS NOT NULL THEN g.lat ELSE 0.0 END AS lat,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 0.0 WHEN g.ip IS NOT NULL THEN g.lon ELSE 0.0 END AS lon,
  CASE WHEN {_PRIVATE.format(ip='r.geo_ip')} THEN 'Unknown' WHEN g.ip IS NOT NULL THEN g.isp ELSE 'Unknown' END AS isp
FROM ({_IPS}) r LEFT JOIN geo_ips g ON g.ip = r.geo_ip
"""

GEOLOCATE_REQUESTS_SQL = f"""
SELECT request_id, ip, country, country_code, region, city, lat, lon, isp, is_private FROM ({_GEO})
"""

_DISTANCE = """floor(6371.0 * 2 * atan2(sqrt(least(pow(sin(radians(g.lat2 - {lat}) / 2), 2)
  + cos(radians({lat})) * cos(radians(g.lat2)) * pow(sin(radians(g.lon2 - {lon}) / 2), 2), 1.0)),
  sqrt(1 - least(pow(sin(radians(g.lat2 - {lat}) / 2), 2)
  + cos(radians({lat})) * cos(radians(g.lat2)) * pow(sin(radians(g.lon2 - {lon}) / 2), 2), 1.0))) + 0.5)::INTEGER"""

NEAREST_REGION_SQL = f"""
WITH d AS (
  SELECT p.ip, g.id AS region_id, g.position, {_DISTANCE.format(lat='p.lat', lon='p.lon')} AS distance_km
  FROM geo_ips p, (SELECT id, position, lat AS lat2, lon AS lon2 FROM regions) g
), r AS (
  SELECT ip, list({{'region_id': region_id, 'distance_km': distance_km}} ORDER BY distance_km, position) AS ranking
  FROM d GROUP BY ip
)
SELECT ip, ranking[1].region_id AS region_id, ranking[1].distance_km AS distance_km, ranking FROM r
"""

_ROUTED = f"""
WITH geo AS ({_GEO}),
near AS (
  SELECT q.request_id, arg_min(g.id, g.position + 1000 * {_DISTANCE.format(lat='q.lat', lon='q.lon')}) AS near_id,
         min({_DISTANCE.format(lat='q.lat', lon='q.lon')}) AS near_km
  FROM geo q, (SELECT id, position, lat AS lat2, lon AS lon2 FROM regions) g GROUP BY q.request_id
),
mapped AS (
  SELECT geo.*, cr.region_id AS mapped_id, near.near_id, near.near_km
  FROM geo LEFT JOIN country_regions cr ON cr.country_code = geo.country_code
  JOIN near ON near.request_id = geo.request_id
),
decided AS (
  SELECT *,
    CASE WHEN is_private OR country_code = 'XX' THEN 'us-east'
         WHEN mapped_id IS NOT NULL THEN CASE WHEN mapped_id IN (SELECT id FROM regions) THEN mapped_id
                                              ELSE (SELECT id FROM regions ORDER BY position LIMIT 1) END
         ELSE near_id END AS region_id,
    CASE WHEN is_private OR country_code = 'XX' THEN 'local' WHEN mapped_id IS NOT NULL THEN 'country' ELSE 'nearest' END AS decision,
    CASE WHEN is_private OR country_code = 'XX' OR mapped_id IS NOT NULL THEN 0 ELSE near_km END::INTEGER AS distance_km
  FROM mapped
)
SELECT d.*, d.region_id = 'us-east' AS is_current, rg.endpoint
FROM decided d LEFT JOIN regions rg ON rg.id = d.region_id
"""

ROUTE_REGIONS_SQL = f"SELECT request_id, region_id, decision, distance_km, is_current, endpoint FROM ({_ROUTED})"

_PROBED = _ROUTED.replace(_IPS, "SELECT *, coalesce(x_forwarded_for, '127.0.0.1') AS geo_ip FROM requests")

PROBE_ROUTING_SQL = f"""
WITH probed AS ({_PROBED}),
listed AS (
  SELECT request_id, list({{'region_id': g.id, 'distance_km': CASE WHEN decision = 'nearest' THEN km ELSE 0 END}}
    ORDER BY CASE WHEN decision = 'nearest' THEN km ELSE 0 END, g.position) AS all_regions
  FROM (SELECT q.request_id, q.decision, g.id, g.position, {_DISTANCE.format(lat='q.lat', lon='q.lon')} AS km
        FROM probed q, (SELECT id, position, lat AS lat2, lon AS lon2 FROM regions) g) g
  GROUP BY request_id
)
SELECT request_id, ip, country_code, city, lat, lon, is_private, region_id, distance_km, is_current,
       CASE WHEN NOT is_current THEN endpoint END AS would_redirect_to, all_regions
FROM probed JOIN listed USING (request_id)
"""

REGION_TRAFFIC_SHARE_SQL = f"""
SELECT region_id, decision, count(*)::BIGINT AS requests, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({_ROUTED}) GROUP BY 1, 2
"""

UNRESOLVED_IPS_SQL = f"""
SELECT geo_ip AS ip, count(*)::BIGINT AS requests,
       min(requested_at) AT TIME ZONE 'UTC' AS first_seen, max(requested_at) AT TIME ZONE 'UTC' AS last_seen
FROM ({_IPS}) r
WHERE NOT {_PRIVATE.format(ip='geo_ip')} AND geo_ip NOT IN (SELECT ip FROM geo_ips WHERE ip IS NOT NULL)
GROUP BY geo_ip
"""

_RESOLVED = f"""
WITH routed AS (SELECT * FROM ({_ROUTED}) WHERE route = 'redirect'),
j AS (
  SELECT r.*, l.id AS link_id0, l.original_url AS target, l.is_active AS active, l.expires_at AS link_expires
  FROM routed r LEFT JOIN (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY short_code ORDER BY id) = 1) l
    ON l.short_code = r.short_code
),
s AS (
  SELECT *, CASE WHEN NOT is_current THEN 302
                 WHEN link_id0 IS NULL OR NOT coalesce(active, false) THEN 404
                 WHEN coalesce(link_expires < requested_at, false) THEN 410 ELSE 301 END AS status
  FROM j
)
SELECT *, CASE WHEN status = 302 THEN endpoint || '/' || short_code WHEN status = 301 THEN target END AS location,
       CASE WHEN status <> 302 THEN link_id0 END AS link_id
FROM s
"""

RESOLVE_REDIRECTS_SQL = f"SELECT request_id, status, location, link_id FROM ({_RESOLVED})"

BUILD_CLICK_EVENTS_SQL = f"""
SELECT request_id, short_code AS shortCode, target AS originalUrl, click_ip AS ipAddress,
       coalesce(user_agent, '') AS userAgent, referer AS referrer,
       CASE WHEN lower(coalesce(user_agent, '')) SIMILAR TO '.*(bot|crawl|spider|slurp|wget|curl).*' THEN 'bot'
            WHEN lower(coalesce(user_agent, '')) SIMILAR TO '.*(mobile|android|iphone|ipad|ipod).*' THEN 'mobile'
            ELSE 'desktop' END AS deviceType,
       country_code AS country, city, lat, lon,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS clickedAt,
       coalesce(source = 'cache', false) AS cacheHit, 'node-1' AS nodeId, 'us-east' AS regionId
FROM ({_RESOLVED}) WHERE status = 301
"""
