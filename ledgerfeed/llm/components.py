"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.session import write_and_read


def components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node: columns ``node`` and ``root`` (equal within a component).

    ``links`` has two long columns. In each round every node merges into the smallest of its neighbours and
    itself, by hashed names, until no link is left between different nodes. Hashing makes the names
    random, so that long chains shrink by a constant factor a round as well.
    """
    a, b = (F.xxhash64(F.col(c)) for c in links.columns)
    links = write_and_read(links.select(F.col(links.columns[0]).alias("node"), a.alias("a"), b.alias("b"), F.col(links.columns[1]).alias("other")), "links")
    named = links.select("node", F.col("a").alias("name")).union(links.select("other", "b")).distinct()
    edges = links.select("a", "b").where("a <> b").distinct()
    merges = []
    while True:
        both = edges.union(edges.select("b", "a"))
        merge = write_and_read(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")).withColumnRenamed("a", "name"), "merges")
        if merge.isEmpty():
            break
        merges.append(merge)
        left, right = merge.toDF("a", "x"), merge.toDF("b", "y")
        edges = write_and_read(edges.join(left, "a").join(right, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    for merge in merges:
        named = named.join(merge, "name", "left").select("node", F.coalesce("into", "name").alias("name"))
    return named.select("node", F.col("name").alias("root"))
