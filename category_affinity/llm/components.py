"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from category_affinity.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node, the component being its smallest node.

    ``links`` has columns ``a, b``.  Every round hangs each node's neighbours on
    the smallest of them, first the larger neighbours, then the smaller ones,
    until all nodes hang on their component's smallest; the number of rounds
    grows with the logarithm of the longest path.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.distinct(), "component_links")
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))
        smaller = larger.join(least, F.col("a") == F.col("n")).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.union(least).distinct(), "component_links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = now
