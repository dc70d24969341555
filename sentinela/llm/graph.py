"""Connected components of a link table, by alternating star contractions.

Every round links each node's larger neighbours to the smallest node it
touches, then does the same for its smaller neighbours, until all links form
stars around the smallest node of their component. The rounds grow with the
logarithm of the component size. Links stay in tables throughout; a node's
smallest neighbour is a partial aggregate, so a hub's links spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def star_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; ``links`` has two
    columns of node ids. The root is the smallest node of its component."""
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        outward = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inward.union(lowest).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
