"""Connected components of a table of links, by alternating large and small stars.

Each pass points nodes at the smallest node they can see, with one aggregation
and one join per half; chains shrink by at least half per pass.  Nothing but a
changed-or-not figure reaches the driver, and each pass is written to the
shared checkpoint folder, so a lost executor never restarts the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from channelscope.session import cut_lineage

#: Tasks that the neighbours of one node are dealt over.
PARTS = 16


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the smaller and the node itself) neighbours at the smallest one."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    seen = seen.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int"))
    # a bit for every part that has neighbours of the node, so each of them finds the root where it is
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.expr("bit_or(shiftleft(1, part))").alias("parts"))
    used = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    moved = ((seen.where("b > a") if larger else seen).join(least.select("a", "root", F.explode(used).alias("part")), ["a", "part"])
             .select(F.col("b").alias("a"), F.col("root").alias("b")))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``) that is not the smallest of its component.

    Links with a null end and links of a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False), "components")
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
