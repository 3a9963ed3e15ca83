"""Sharding by a k-d tree: cut at weighted medians along the widest dimension until leaves reach a size."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.session import materialize

from .cuts import cuts

PLACE_BITS, GROUP_BITS = 24, 28  # of a cut key; eight more bits come from the rows of heavy groups


def kd_shards(rows: DataFrame, dimensions: list[str], weight: str, group: str, leaf: float) -> DataFrame:
    """Add ``shard`` and ``slot`` to a table of metadata.

    Every node of the tree is cut at the weighted median of the dimension in which it is widest, relative to the whole
    table (the first of equals), until a shard holds ``leaf`` of the weight or less on average.  Rows with the same
    value are ordered by their ``group``, which stays together.  Only a group with more than a fiftieth of ``leaf``, and more
    than the heaviest row, is ordered by a hash of its rows, so that a median can cut it.  Slots number the rows of a shard
    without gaps from 0.  Null values count as the smallest.
    """
    spans = rows.agg(F.sum(weight), F.count("*"), F.max(weight), *(f(d) for d in dimensions for f in (F.min, F.max))).first()
    total, count, heaviest, ends = spans[0] or 0, spans[1], spans[2] or 0, spans[3:]
    low, high = ends[::2], ends[1::2]
    levels = max(0, math.ceil(math.log2(total / leaf) - 1e-9)) if total else 0
    columns = rows.columns
    place = {d: (F.coalesce((F.col(d) - F.lit(a)) / F.lit(float(b - a) or 1.0), F.lit(0.0)) if b is not None else F.lit(0.0))
             for d, a, b in zip(dimensions, low, high)}
    row_bits = 60 - PLACE_BITS - GROUP_BITS
    # There are fewer than 50 such groups for each shard.
    heavy = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(weight).alias("_all")).filter(
        F.col("_all") > max(leaf / 50, heaviest)).select("_group", F.lit(True).alias("_heavy"))
    own = F.when(F.col("_heavy"), F.shiftrightunsigned(F.xxhash64(*columns), 64 - row_bits)).otherwise(0)
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS), row_bits) + own
    nodes = rows.join(F.broadcast(heavy), F.col(group).eqNullSafe(F.col("_group")), "left").select(
        *columns, F.lit(0).alias("shard"), tie.alias("_tie"))
    for level in range(levels):
        widths = nodes.groupBy("shard").agg(F.sum(weight).alias("_all"), *(
            (F.max(x) - F.min(x)).alias(f"_{i}") for i, x in enumerate(place.values())))
        widest = F.greatest(*(f"_{i}" for i in range(len(place))), F.lit(0.0))
        axis = reduce(lambda rest, i: F.when(F.col(f"_{i}") == widest, i).otherwise(rest), reversed(range(len(place))), F.lit(0))
        chosen = widths.select("shard", axis.alias("_axis"), F.ceil(F.col("_all") / 2).alias("wanted"))
        at = reduce(lambda rest, i: F.when(F.col("_axis") == i, list(place.values())[i]).otherwise(rest), range(len(place)), F.lit(0.0))
        keyed = materialize(nodes.join(F.broadcast(chosen), "shard").withColumn(
            "_key", F.shiftleft((at * ((1 << PLACE_BITS) - 1)).cast("long"), 60 - PLACE_BITS) + F.col("_tie")))
        cut = cuts(keyed.select(F.col("shard").alias("part"), F.col("_key").alias("key"), F.col(weight).alias("weight")),
                   chosen.select(F.col("shard").alias("part"), "wanted"), 1 << level)
        mostly_above = (F.col("_key") == F.col("cut")) & (F.col("wanted") - F.col("before") < F.col("at") / 2)
        above = (F.col("_key") > F.col("cut")) | mostly_above
        nodes = keyed.join(F.broadcast(cut), F.col("shard") == F.col("part")).withColumn(
            "shard", F.col("shard") * 2 + above.cast("int")).select(*columns, "shard", "_tie")
    # Number the rows in runs that a hash makes, and move each run behind those before it.
    runs = nodes.withColumn("_run", F.pmod(F.xxhash64(*columns), F.lit(count // 100_000 + 1)))
    sizes = runs.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*columns))
    return runs.withColumn("_number", number).join(offsets, ["shard", "_run"]).select(
        *columns, "shard", (F.col("_offset") + F.col("_number") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes, by the size and the characters of their texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                   F.length(text).cast("long").alias("characters")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    placed = kd_shards(rows, ["size", "characters"], "size", "text_crc32", total / shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
