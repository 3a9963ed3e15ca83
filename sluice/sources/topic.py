"""A change topic kept as files: keyed records in partitions, with offsets that have no gaps.

The records have the columns of a landed topic, so the reader of the topic reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize, release
from sluice.sources.store import BUCKET, Store, Version

RECORDS = "stream_records"


def publish(store: Store, records: DataFrame, order: list[str]) -> Version:
    """Append records (key, value, topic, timestamp and the columns ``order``) to the topic in ``store``.

    Each bucket of the store is a partition; records with one key share it and keep their ``order``, whose values should
    differ.  Offsets go on from those of earlier batches.  Either the whole batch is published or, after a crash or if
    another writer was faster, nothing of it.
    """
    base = store.version()
    following = base.notes.get("next_offsets", [0] * store.buckets)
    # Sorted ranges of a partition are numbered apart and then moved behind each other, so no task sorts a whole partition.
    ranges = materialize(records.withColumn("partition", store.bucket_of("key")).repartitionByRange("partition", *order)
                         .withColumn("_range", F.spark_partition_id()))
    sizes = materialize(ranges.groupBy("partition", "_range").agg(F.count("*").alias("_n")))
    before = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = F.get(F.array(*map(F.lit, following)), F.col("partition")) + F.coalesce(F.sum("_n").over(before), F.lit(0))
    place = F.row_number().over(Window.partitionBy("partition", "_range").orderBy(*order)) - 1
    numbered = ranges.withColumn("_place", place).join(sizes.select("partition", "_range", first.alias("_first")), ["partition", "_range"]).select(
        "key", "value", "topic", "partition", (F.col("_first") + F.col("_place")).cast("long").alias("offset"), "timestamp",
        F.col("partition").alias(BUCKET))
    added = dict(sizes.groupBy("partition").agg(F.sum("_n")).collect())
    version = store.commit(base, append={RECORDS: numbered}, notes={"next_offsets": [n + added.get(i, 0) for i, n in enumerate(following)]})
    release(ranges, sizes)
    return version
