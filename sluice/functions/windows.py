"""Time windows for backfills: consecutive chunks anchored at the range start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_bounds(start: Column, end: Column, chunk_days: int) -> Column:
    """Array of (window_index, window_start, window_end) tiling [start, end).

    Windows are ``chunk_days`` long, the last one clipped at ``end``; an empty
    or reversed range gives no windows.
    """
    if chunk_days <= 0:
        raise ValueError("chunk_days must be positive")
    step = F.expr(f"INTERVAL {int(chunk_days)} DAYS")
    starts = F.sequence(start, end - F.expr("INTERVAL 1 MICROSECOND"), step)
    starts = F.when(start < end, starts).otherwise(F.array().cast("array<timestamp>"))
    return F.transform(starts, lambda s, i: F.struct(
        i.alias("window_index"), s.alias("window_start"), F.least(s + step, end).alias("window_end")))


def window_index(t: Column, start: Column, chunk_days: int) -> Column:
    """Index of the window holding ``t`` when windows of ``chunk_days`` start at ``start``."""
    chunk_micros = int(chunk_days) * 86_400_000_000
    return F.floor((F.unix_micros(t) - F.unix_micros(start)) / F.lit(chunk_micros)).cast("int")
