"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``, the smallest id of its component.

    Alternates two steps until every component is a star around its smallest id: each id
    links its larger neighbours, then its smaller ones, to the smallest id it knows.
    Neighbour lists are never gathered; only their minimum is. Links with a null end and
    links of an id with itself are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "least-neighbours")
        edges = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct(), "links")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        edges = stored(edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _is_settled(edges: DataFrame) -> bool:
    """Whether every id either is the centre of a star or has one link, to such a centre."""
    ends = edges.select("a", F.lit(1).alias("n")).unionByName(edges.select(F.col("b").alias("a"), F.lit(None).alias("n")).distinct())
    return ends.groupBy("a").count().where("count > 1").isEmpty()
