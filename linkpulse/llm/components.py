"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach.

    ``links`` has two columns of one type, in any order and with repeats.
    Returns ``node`` and ``root`` for every node with a link to another.

    Each round first lets every node tie its larger neighbours to the smallest
    node it knows, then its smaller ones. Links never multiply, and after few
    rounds each component is a star around its smallest node. Smallest
    neighbours are written out before they are joined, so that adaptive
    execution can split the links of a node with very many.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = staged(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "components"
    )
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = staged(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")), "components-low")
        large = staged(
            both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct(),
            "components-large",
        )
        least = staged(large.groupBy("node").agg(F.min("other").alias("low")), "components-low")
        small = large.join(least, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        stars = staged(
            small.unionByName(least.select("node", F.col("low").alias("other"))).distinct(), "components"
        )
        # Rounds only replace links by links to smaller nodes, so equal sums mean equal links.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return stars.select("node", F.col("other").alias("root")).unionByName(roots)
