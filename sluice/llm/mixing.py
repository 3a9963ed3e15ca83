"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions of documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from sluice.session import materialize

from .cuts import KEY_BITS, cuts, small
from .tasks import annotate
from .words import slices


def water_fill(sizes: list[int], weights: list[float], total: float, epochs: float) -> list[float]:
    """Share ``total`` by weight; no share is above ``epochs`` times its size.

    The excess of a capped source goes to the others by weight, until none is above.  A total that the caps cannot
    hold stays unused.
    """
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left, weight = total - sum(target[i] for i in range(len(sizes)) if i not in open_), sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= epochs * sizes[i] * weight}
        for i in full or open_:
            target[i] = epochs * sizes[i] if full else left * weights[i] / weight
        open_ = open_ - full if full else set()
    return target


def mix(docs: DataFrame, weight: Callable[[int, str | None], float], share: float = 1.0, epochs: float = 2.0, seed: int = 0,
        text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Decide how often each document is taken so that the sources reach their target sizes, in words.

    ``weight`` gives a source's weight from its place in code point order (a null source is last) and its name; the
    sources share ``share`` times all words.  The totals of the sources, one row for each, pass through the driver.
    Adds to the columns of ``docs``: size, source_size, target, copies (whole repetitions), part (words of a last,
    fractional one) and taken.  A source that is taken 1.3 times has every document once, and again those whose seeded
    hashes of key and text come first, until the target is met; the last of these counts in part, and so does each of its
    equals if rows repeat.  A null text has no words.  Columns of ``docs`` with the name of an added one give way to it.
    """
    def count():
        return lambda batch: [np.concatenate([t.n_words for t in slices(batch.column(text))])]

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")), 64 - KEY_BITS)
    sized = annotate(docs.withColumn("_draw", draw), [*docs.columns, "_draw"], "size long", count, [text])
    origin = F.col(f"`{source}`")
    rows = materialize(annotate(docs.withColumn("_draw", draw), [source, "_draw"], "size long", count, [text]))
    totals = sorted(((r[0], r[1]) for r in rows.groupBy(source).agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = water_fill([n for _, n in totals], [weight(i, name) for i, (name, _) in enumerate(totals)], share * sum(n for _, n in totals), epochs)
    plan = []
    for part, ((name, size), target) in enumerate(zip(totals, targets)):
        copies = int(target // size) if size else 0
        plan.append((part, name, size, float(target), copies, round(target) - copies * size))
    parts = len(plan)
    plan = docs.sparkSession.createDataFrame(plan, T.StructType.fromDDL(
        "part int, _source string, source_size long, target double, copies int, wanted long"))
    cut = cuts(rows.join(small(plan, parts), origin.eqNullSafe(F.col("_source"))).select("part", F.col("_draw").alias("key"), F.col("size").alias("weight")),
               plan.select("part", "wanted"), parts)
    plan = small(plan.join(cut, "part").drop("part"), parts)
    again, last = F.col("_draw") < F.col("cut"), F.col("_draw") == F.col("cut")
    part = F.when(last & (F.col("at") > 0), F.expr("cast(size * ((wanted - before) / at) as long)")).otherwise(0)
    out = sized.join(plan, origin.eqNullSafe(F.col("_source"))).withColumns({"part": part, "copies": F.col("copies") + again.cast("int")})
    return out.withColumn("taken", F.col("copies") * F.col("size") + F.col("part")).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies", "part", "taken")),
        "size", "source_size", "target", "copies", "part", "taken")


def repeat(mixed: DataFrame, text: str = "text", whole: bool = False) -> DataFrame:
    """Turn decisions into documents: one row for each copy, and one with the first words for a part.

    With ``whole`` no text is cut: a part of half a document or more becomes a copy, a smaller one is left out.
    """
    if whole:
        rounded = (F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))
        mixed = mixed.withColumns({"copies": F.col("copies") + rounded.cast("int"), "part": F.lit(0)})
    words = F.filter(F.split(F.col(f"`{text}`"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pieces = F.array_repeat(F.col(f"`{text}`"), F.col("copies"))
    first = F.when(F.col("part") > 0, F.array(F.array_join(F.slice(words, 1, F.col("part").cast("int")), " "))).otherwise(F.array().cast("array<string>"))
    made = ("size", "source_size", "target", "copies", "part", "taken")
    return mixed.select(*(F.explode(F.concat(pieces, first)).alias(c) if c == text else F.col(f"`{c}`") for c in mixed.columns if c not in made))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with the weights 5, 2, 1, 5, ... takes at one and a half times the size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs, lambda place, _: (5, 2, 1)[place % 3], share=1.5).select("doc_id", "size", "source_size", "target", "taken")
