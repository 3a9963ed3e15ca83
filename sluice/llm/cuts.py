"""Where running totals reach given amounts, found from distributed histograms instead of a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sluice.session import materialize

KEY_BITS, STEP_BITS = 60, 12
BROADCAST_ROWS = 100_000


def small(table: DataFrame, rows: int) -> DataFrame:
    """Ask for ``table``, which has that many ``rows``, to be broadcast unless they are many.

    Joined rows then stay where they are, however many of them one part has.
    """
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def cuts(rows: DataFrame, wanted: DataFrame, parts: int) -> DataFrame:
    """For each part, the smallest key at which its running weight reaches the wanted amount.

    ``rows`` has part, key (a long from 0 to 2**60 - 1) and weight (a long); ``wanted`` has part and wanted, for
    at most ``parts`` parts.  Returns part, cut, before (the weight of smaller keys) and at (that of the cut itself).  An amount above the total is taken
    as the total.  Each round narrows the range of a part 4096 times, by one histogram.
    """
    state = wanted.withColumns({"cut": F.lit(0).cast("long"), "before": F.lit(0).cast("long")})
    order = Window.partitionBy("part").orderBy("bin")
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = rows.join(small(state, parts), "part").filter(F.shiftright("key", shift + STEP_BITS) == F.col("cut"))
        bins = inside.groupBy("part", "wanted", "before", F.shiftright("key", shift).alias("bin")).agg(F.sum("weight").alias("at"))
        reached = bins.withColumn("upto", F.col("before") + F.sum("at").over(order)).withColumn(
            "last", F.lead("bin").over(order).isNull())
        chosen = F.min_by(F.struct(F.col("bin").alias("cut"), (F.col("upto") - F.col("at")).alias("before"), "at"), "bin")
        state = reached.filter((F.col("upto") >= F.col("wanted")) | F.col("last")).groupBy("part", "wanted").agg(
            chosen.alias("next")).select("part", "wanted", "next.*")
        if shift:
            state = state.drop("at")
    return materialize(state.drop("wanted"))
