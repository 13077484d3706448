"""Connected components of a link table, without bringing any of it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from suite_analytics.session import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns ``a``, ``b``).

    Returns ``node`` and ``component`` for each node that has a link. Alternates
    two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Chains shorten by half or
    more per turn, so the number of turns grows with the logarithm of the longest
    chain. Each turn is written to the shared checkpoint folder. Links to null
    and to itself are ignored; an empty table gives an empty result.
    """
    edges = reliable(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = reliable(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low")).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
