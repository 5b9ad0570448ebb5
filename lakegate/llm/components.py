"""Connected components by randomised contraction, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for each end of ``links(a, b)``; a component is named by its smallest id.

    In each round every node joins the neighbour that comes first in a random
    order (itself included), and links between joined nodes vanish.  That
    leaves a fraction of the links each time, whatever the graph's shape.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    roots = stored(nodes.select("id", F.col("id").alias("root")), "roots")
    round_no = 0
    while not links.isEmpty():
        round_no += 1

        order = F.lit(round_no)
        near = F.min(F.struct(F.xxhash64("b", order).alias("rank"), F.col("b").alias("id"))).alias("near")
        own = F.struct(F.xxhash64("a", order).alias("rank"), F.col("a").alias("id"))
        joined = links.union(links.select("b", "a")).groupBy("a").agg(near).select("a", F.least("near", own)["id"].alias("to"))
        joined = stored(joined, "joined")
        roots = stored(
            roots.join(joined, roots["root"] == joined["a"], "left").select("id", F.coalesce("to", "root").alias("root")), "roots"
        )
        ends = links.join(joined.withColumnRenamed("to", "x"), "a").select("b", "x")
        ends = ends.join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        links = stored(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    names = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(names, "root").select("id", "component")
