"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that has a link: columns node, root.

    ``links`` has columns a and b. Two steps alternate until nothing changes: every
    node's larger neighbours move to its smallest neighbour, then its smaller ones
    do. Trees of links so turn into stars in a logarithmic number of rounds. Each step
    takes a minimum per node and joins it back, so a node with very many links is
    pre-aggregated in the tasks that hold them and its join partition can be split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        edges = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = stored(
            edges.join(least, "hi").select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").where("hi != lo").distinct(),
            "links",
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionAll(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        seen = state
