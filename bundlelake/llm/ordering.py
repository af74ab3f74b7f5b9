"""Gapless positions in a total order, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed

# monotonically_increasing_id() keeps the row's place within its partition in
# the low 33 bits and the partition number above them.
PLACE_BITS = 33


def with_position(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """``df`` with the 0-based position of each row in the order of ``order``.

    Rows are dealt by ranges of the order, sorted within each range and saved.
    Only the row count of each range is then summed up, so the one ungrouped
    window sees one row per partition.  Pass narrow rows, and end ``order`` with
    a unique column: equal rows otherwise take their positions in any order,
    and a value that many rows share can not be split over ranges."""
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = checkpointed(dealt.withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", PLACE_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = F.col("__place").bitwiseAND((1 << PLACE_BITS) - 1)
    return (
        placed.withColumn("__part", part)
        # One row per partition of the sorted rows: bounded by the partition count.
        .join(F.broadcast(starts), "__part")
        .withColumn(name, F.col("__start") + within)
        .drop("__part", "__start", "__place")
    )
