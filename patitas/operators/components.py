"""Connected components of a large graph, computed with joins.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n)
rounds. Each round is an aggregation plus a join; no vertex's neighbourhood is
ever collected into one row, and a lineage cut every few rounds keeps plans
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    # Link every strictly larger neighbour of u to the smallest vertex of N(u)+u.
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(m, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient edges to the larger end; link u and its smaller neighbours to the smallest.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and cut lineage in the session's reliable checkpoint folder."""
    from patitas.session import work_dir

    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every vertex points at one target only, and no target points anywhere."""
    degree = edges.groupBy("u").agg(F.count("*").alias("n"))
    ends = edges.select(F.col("v").alias("u")).distinct().withColumn("target", F.lit(True))
    return degree.join(ends, "u", "left").filter((F.col("n") > 1) | F.col("target").isNotNull()).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has column ``id``; ``edges`` has ``u`` and ``v`` (same type).
    Returns ``id`` and ``component``. Rounds go on until nothing is left to link.
    """
    e = edges.select("u", "v").filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = _cut(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    # At the fixed point each component is one star around its smallest vertex.
    while not _is_star_forest(e):
        e = _cut(_small_star(_large_star(e)))
    labels = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (
        vertices.select("id")
        .distinct()
        .join(labels, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
