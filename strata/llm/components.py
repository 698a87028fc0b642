"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b`` of one ordered type, in either
    direction and repeated at will. Each pass hangs every node's larger
    neighbours, then its smaller ones, below the smallest it knows; long chains
    halve, so passes grow with the logarithm of the longest chain. Each half of
    a pass is written to the shared folder, and its joins are shuffled, so the
    driver holds neither links nor plans that grow from pass to pass.
    """
    edges = staged(links.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = staged(_hung(both, larger=True), "links")
        edges = staged(_hung(edges, larger=False), "links")
        # The pass ends when no edge changed.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each ``a`` (the larger ones, or the smaller ones and itself) to the least."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    # Without the hint, the least neighbours of every pass would be broadcast from the driver.
    joined = edges.join(least.hint("merge"), "a")
    if larger:
        out = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.select("a", F.col("m").alias("b"))))
    return out.filter(F.col("a") != F.col("b")).distinct()
