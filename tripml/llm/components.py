"""Connected components of a large graph, edges and labels staying on Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.llm.tables import saved


def component_labels(links: DataFrame) -> DataFrame:
    """Every vertex of the undirected edges ``(a, b)`` as ``(id, component_id)``.

    The component is named after its smallest vertex. Each pass links the larger neighbours of
    every vertex, then its smaller ones, to the smallest vertex near it, until all components
    are stars; the number of passes grows with the logarithm of a component's width. Smallest
    neighbours are aggregated and joined back, so a vertex with very many links is no one
    task's work."""
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
