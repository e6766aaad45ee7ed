"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import keep


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, component.

    ``links`` has the columns a and b (long); order, repeats and self-links don't matter, links
    with a null are ignored.  A component's smallest node has no row of its own.

    Every pass moves links towards the smallest neighbour, first those of the larger neighbours
    and then those of the smaller ones, until each component is a star around its smallest node.
    Passes grow with the logarithm of the number of nodes.  Only the number of links and a checksum
    reach the driver: joins are merge joins, as files of links are too well compressed for Spark to tell
    how many rows a broadcast would hold.  Each pass is stored in the shared folder, so a lost executor
    costs one pass.
    """
    now = keep(_down(links, F.greatest("a", "b"), F.least("a", "b"))
               .where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("v", "u"), "links")
    before, state = None, _state(now)
    while state != before and state[0]:
        both = now.select(F.col("v").alias("x"), F.col("u").alias("y")).union(now.select("u", "v"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        wide = _down(both.join(least.hint("merge"), "x").where("y > x"), F.col("y"), F.col("m")).select("v", "u")
        least = wide.groupBy("v").agg(F.min("u").alias("m"))
        narrow = wide.join(least.hint("merge"), "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        now = keep(narrow.where("v <> u").union(least.select("v", "m")).distinct(), "links")
        before, state = state, _state(now)
    return now.select(F.col("v").alias("node"), F.col("u").alias("component"))


def _down(df: DataFrame, v, u) -> DataFrame:
    """Distinct links from a larger node v to a smaller node u."""
    out = df.withColumn("v", v).withColumn("u", u).where("v <> u")
    return out.dropDuplicates(["v", "u"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
