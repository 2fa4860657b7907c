"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored


def smallest_reachable(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root`` (the smallest id of its component) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours.  Both keep
    the components and need about log(n) rounds in all; every round is written
    to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(smallest.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        links = stored(small, name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.groupBy("a").agg(F.min("b").alias("root"))
    return roots.select(F.col("a").alias("node"), "root").union(roots.select("root", "root").distinct())
