"""Consistent-hash ownership of link codes as a bucketed range join.

The ring (150 positions per node) is a small dimension. It is turned into
hash ranges ``(lo, hi]`` owned by the node at ``hi``; each range is expanded
into the coarse buckets (``hash >> 16``) it touches, so keys find their range
with an equi-join on the bucket plus a range filter instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.ring import ring_hash

VIRTUAL_NODES = 150
CURRENT_STATES = ("active", "leaving")
AFTER_STATES = ("active", "joining")
HASH_SPACE = 1 << 32
BUCKET_SHIFT = 16


def ring_positions(nodes: DataFrame, states=CURRENT_STATES) -> DataFrame:
    """Distinct ring positions and their node; a shared position goes to the smaller node id."""
    members = nodes.where(F.col("state").isin(list(states))).select("node_id").distinct()
    vnodes = members.select(
        "node_id", F.explode(F.sequence(F.lit(0), F.lit(VIRTUAL_NODES - 1))).alias("i")
    )
    hashed = vnodes.select(
        "node_id", ring_hash(F.concat(F.col("node_id"), F.lit(":vnode:"), F.col("i").cast("string"))).alias("position")
    )
    return hashed.groupBy("position").agg(F.min("node_id").alias("node_id"))


def ring_ranges(positions: DataFrame) -> DataFrame:
    """Hash ranges ``lo < h <= hi`` with their owner and the owner's ring index.

    The first position also owns everything above the last one (wrap-around).
    The window runs over the ring only, whose size is bounded by the node count.
    """
    order = Window.orderBy("position")
    indexed = positions.select(
        "position",
        "node_id",
        (F.row_number().over(order) - 1).alias("idx"),
        F.coalesce(F.lag("position").over(order), F.lit(-1).cast("bigint")).alias("lo"),
        F.first("node_id").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first_node"),
        F.max("position").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_last"),
    )
    regular = indexed.select("lo", F.col("position").alias("hi"), "node_id", "idx")
    wrap = indexed.where(F.col("idx") == 0).select(
        F.col("_last").alias("lo"), F.lit(HASH_SPACE - 1).cast("bigint").alias("hi"), F.col("_first_node").alias("node_id"), F.lit(0).alias("idx")
    )
    return regular.unionByName(wrap)


def _locate(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each key (with ``key_hash``) to the range that owns it.

    Spark broadcasts the ranges of a small ring. Those of a large one are
    shuffled, and no bucket then holds a large share of the keys.
    """
    touched = F.sequence(F.shiftright(F.col("lo") + 1, BUCKET_SHIFT), F.shiftright(F.col("hi"), BUCKET_SHIFT))
    keyed = keys.withColumn("bucket", F.shiftright(F.col("key_hash"), BUCKET_SHIFT))
    return keyed.join(ranges.withColumn("bucket", F.explode(touched)), "bucket", "left").where(
        F.col("lo").isNull() | ((F.col("key_hash") > F.col("lo")) & (F.col("key_hash") <= F.col("hi")))
    ).drop("bucket", "lo", "hi")


def assign_shards(links: DataFrame, nodes: DataFrame, states=CURRENT_STATES) -> DataFrame:
    """Owner node of every link code on the ring of nodes in ``states`` (null for an empty ring)."""
    keys = links.select("id", "short_code", ring_hash(F.col("short_code")).alias("key_hash"))
    located = _locate(keys, ring_ranges(ring_positions(nodes, states)))
    return located.select("id", "short_code", "key_hash", "node_id")


def ring_replicas(positions: DataFrame, count: int) -> DataFrame:
    """For every ring index, the first ``count`` distinct nodes clockwise from it, owner first."""
    ring = positions.agg(F.array_sort(F.collect_list(F.struct("position", "node_id"))).alias("ring"))
    nodes_in_order = F.transform("ring", lambda p: p["node_id"])
    exploded = ring.select(nodes_in_order.alias("ring"), F.posexplode(nodes_in_order).alias("idx", "_node"))
    n = F.size("ring")
    walk = F.concat(F.slice("ring", F.col("idx") + 1, n - F.col("idx")), F.slice("ring", F.lit(1), F.greatest(F.col("idx"), F.lit(1))))
    walk = F.when(F.col("idx") == 0, F.col("ring")).otherwise(walk)
    return exploded.select("idx", F.slice(F.array_distinct(walk), 1, count).alias("replicas"))


def assign_replicas(links: DataFrame, nodes: DataFrame, count: int = 3, states=CURRENT_STATES) -> DataFrame:
    """The first ``count`` distinct nodes clockwise from each link code, owner first."""
    positions = ring_positions(nodes, states)
    keys = links.select("id", "short_code", ring_hash(F.col("short_code")).alias("key_hash"))
    joined = _locate(keys, ring_ranges(positions)).join(ring_replicas(positions, count), "idx", "left")
    return joined.select(
        "id", "short_code", F.posexplode_outer("replicas").alias("rank", "node_id")
    ).where(F.col("node_id").isNotNull()).select("id", "short_code", (F.col("rank") + 1).alias("rank"), "node_id")


def shard_moves(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Codes whose owner differs between the current ring and the ring after the change."""
    owned = links.select("id", "short_code", ring_hash(F.col("short_code")).alias("key_hash"))
    for states, name in ((CURRENT_STATES, "old_node"), (AFTER_STATES, "new_node")):
        owned = _locate(owned, ring_ranges(ring_positions(nodes, states))).drop("idx").withColumnRenamed("node_id", name)
    return owned.where(~F.col("old_node").eqNullSafe(F.col("new_node"))).select("id", "short_code", "old_node", "new_node")


def shard_load(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ring positions and owned codes per node of the current ring, with each node's key share."""
    positions = ring_positions(nodes, CURRENT_STATES)
    members = nodes.where(F.col("state").isin(list(CURRENT_STATES))).select("node_id").distinct()
    per_node_positions = positions.groupBy("node_id").agg(F.count(F.lit(1)).cast("int").alias("positions"))
    owned = assign_shards(links, nodes).groupBy("node_id").agg(F.count(F.lit(1)).alias("keys"))
    joined = members.join(per_node_positions, "node_id", "left").join(owned, "node_id", "left")
    keys = F.coalesce("keys", F.lit(0)).cast("bigint")
    # Every link has exactly one owner on a non-empty ring, so the keys of all
    # ring nodes add up to the number of links rows.
    total = F.sum(keys).over(Window.partitionBy())
    return joined.select(
        "node_id",
        F.coalesce("positions", F.lit(0)).cast("int").alias("positions"),
        keys.alias("keys"),
        F.when(total > 0, keys / total).cast("double").alias("key_share"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).


def _ring_sql(states) -> str:
    names = ", ".join(f"'{s}'" for s in states)
    return f"""SELECT pos, min(node_id) AS node_id FROM (
    SELECT node_id, ('0x' || substr(md5(node_id || ':vnode:' || i::VARCHAR), 1, 8))::BIGINT AS pos
    FROM nodes, range(0, {VIRTUAL_NODES}) t(i) WHERE state IN ({names})
  ) GROUP BY pos"""


_KEYS = "SELECT id, short_code, ('0x' || substr(md5(short_code), 1, 8))::BIGINT AS h FROM links"


def _owner_sql(ring: str) -> str:
    """The node of ``ring`` that owns the key ``k``."""
    return f"""coalesce((SELECT r.node_id FROM {ring} r WHERE r.pos >= k.h ORDER BY r.pos LIMIT 1),
           (SELECT r.node_id FROM {ring} r ORDER BY r.pos LIMIT 1))"""


ASSIGN_SHARDS_SQL = f"""
WITH ring AS ({_ring_sql(CURRENT_STATES)}), keys AS ({_KEYS})
SELECT k.id, k.short_code, k.h AS key_hash, {_owner_sql("ring")} AS node_id FROM keys k
"""

ASSIGN_REPLICAS_SQL = f"""
WITH ring AS ({_ring_sql(CURRENT_STATES)}), keys AS ({_KEYS}),
dist AS (
  SELECT k.id, k.short_code, r.node_id,
         min(CASE WHEN r.pos >= k.h THEN r.pos - k.h ELSE r.pos - k.h + {HASH_SPACE} END) AS d
  FROM keys k, ring r GROUP BY 1, 2, 3
)
SELECT id, short_code, rank, node_id FROM (
  SELECT id, short_code, node_id, (row_number() OVER (PARTITION BY id ORDER BY d))::INTEGER AS rank FROM dist
) WHERE rank <= 3
"""

SHARD_MOVES_SQL = f"""
WITH ring AS ({_ring_sql(CURRENT_STATES)}), next_ring AS ({_ring_sql(AFTER_STATES)}), keys AS ({_KEYS}),
owners AS (SELECT k.id, k.short_code, {_owner_sql("ring")} AS old_node, {_owner_sql("next_ring")} AS new_node FROM keys k)
SELECT id, short_code, old_node, new_node FROM owners WHERE old_node IS DISTINCT FROM new_node
"""

SHARD_LOAD_SQL = f"""
WITH ring AS ({_ring_sql(CURRENT_STATES)}),
members AS (SELECT DISTINCT node_id FROM nodes WHERE state IN ('active', 'leaving')),
owners AS ({ASSIGN_SHARDS_SQL}),
owned AS (SELECT node_id, count(*) AS keys FROM owners GROUP BY 1),
pos AS (SELECT node_id, count(*) AS positions FROM ring GROUP BY 1)
SELECT m.node_id, coalesce(p.positions, 0)::INTEGER AS positions, coalesce(o.keys, 0)::BIGINT AS keys,
       coalesce(o.keys, 0)::DOUBLE / (SELECT count(*) FROM links) AS key_share
FROM members m LEFT JOIN pos p USING (node_id) LEFT JOIN owned o USING (node_id)
"""


def shard_move_summary(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """How many link codes move between each pair of nodes in a ring change, and their share.

    The share divides by all links rows; the total is a one-row aggregate
    joined on a constant key (a single broadcast row).
    """
    moves = shard_moves(links, nodes).groupBy("old_node", "new_node").agg(F.count(F.lit(1)).alias("keys"))
    total = links.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    return (
        moves.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("old_node", "new_node", "keys", (F.col("keys") / F.col("_all")).cast("double").alias("share"))
    )


SHARD_MOVE_SUMMARY_SQL = f"""
SELECT old_node, new_node, count(*)::BIGINT AS keys, count(*)::DOUBLE / (SELECT count(*) FROM links) AS share
FROM ({SHARD_MOVES_SQL}) GROUP BY 1, 2
"""
