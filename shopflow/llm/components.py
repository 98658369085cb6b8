"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest one: the larger neighbours, or the smaller ones.

    ``edges`` holds (u, v) with u > v.  The smallest neighbour comes from an
    aggregation and is joined back, so no node's neighbours ever meet in one task.
    """
    if large:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = edges.join(least, "u")
    if large:
        moved = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", F.col("m").alias("v"))))
    return moved.filter(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    ``links`` has two columns of comparable ids.  Rows with a null or with
    equal ids link nothing; nodes without any link are not returned.  Every
    round writes its edges to the shared checkpoint folder; the work is done
    when a round changes none.
    """
    a, b = links.columns
    edges = materialize(links.filter(F.col(a) != F.col(b))
                             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    before = state(edges)
    while True:
        edges = materialize(_stars(_stars(edges, large=True), large=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", F.col("v").alias("component")).distinct())
