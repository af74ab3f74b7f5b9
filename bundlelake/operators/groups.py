"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """(id, least) for every id in ``links``, a table of pairs (a, b): the least id that links reach from it.

    In each round every id takes the least one that it or a neighbour knows, and then what that one
    knows.  So the known distance doubles, and a chain of n links ends after about log(n) rounds."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    known = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("least")))
    while True:
        near = both.join(known.select(F.col("id").alias("b"), "least"), "b").groupBy(F.col("a").alias("id")).agg(F.min("least").alias("near"))
        near = known.join(near, "id").select("id", "least", F.least("least", "near").alias("near"))
        ahead = known.select(F.col("id").alias("near"), F.col("least").alias("ahead"))
        found = checkpointed(near.join(ahead, "near").select("id", F.least("near", "ahead").alias("least"), F.col("least").alias("before")))
        known = found.select("id", "least")
        if found.where("least <> before").isEmpty():
            return known
