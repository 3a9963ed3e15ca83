"""Backfills: scope, window assignment, the progress ledger and its totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.windows import window_bounds, window_index
from sluice.operators.fold import keyed_fold

TEMPLATE = ["corp_id", "process_code"]
WINDOW = ["corp_id", "process_code", "window_start", "window_end"]
LIVE_HOURS = 24


def backfill_scope(tenants: DataFrame, templates: DataFrame, start: Column, end: Column, chunk_days: int = 7,
                   corp_id: str | None = None, process_code: str | None = None) -> DataFrame:
    """Units: active tenants (or the given one) x their enabled, undeleted
    templates (or the given code) x windows.  Each template row expands its own
    windows with a generator, so no cross join is planned."""
    t = tenants.filter(F.col("corp_id") == corp_id) if corp_id is not None else tenants.filter("is_active")
    tpl = templates.join(t.select("corp_id"), "corp_id", "left_semi")
    if process_code is not None:
        tpl = tpl.filter(F.col("process_code") == process_code)
    else:
        tpl = tpl.filter(F.col("enabled") & ~F.col("is_deleted"))
    return (tpl.select(*TEMPLATE, F.explode(window_bounds(start, end, chunk_days)).alias("w"))
            .select(*TEMPLATE, "w.window_index", "w.window_start", "w.window_end"))


def instances_in_windows(instances: DataFrame, units: DataFrame, start: Column, chunk_days: int = 7) -> DataFrame:
    """Instances joined to the unit whose window holds their create_time.

    The range condition becomes an equi-join on the window index computed from
    create_time, plus a residual bounds check.
    """
    inst = (instances.filter(F.col("create_time").isNotNull())
            .withColumn("window_index", window_index(F.col("create_time"), start, chunk_days)))
    return (inst.join(units, TEMPLATE + ["window_index"])
            .filter((F.col("window_start") <= F.col("create_time")) & (F.col("create_time") < F.col("window_end")))
            .select(*WINDOW, "process_instance_id"))


def _cutoff(as_of: Column) -> Column:
    return as_of - F.expr(f"INTERVAL {LIVE_HOURS} HOURS")


def running_cursors(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Per template, the newest running cursor created within the last 24 hours."""
    live = ledger.filter((F.col("status") == "running") & (F.col("created_at") > _cutoff(as_of)))
    best = live.groupBy(*TEMPLATE).agg(F.max_by(F.struct("window_start", "window_end", "created_at"),
                                                 F.struct("created_at", "window_start")).alias("c"))
    return best.select(*TEMPLATE, "c.window_start", "c.window_end", "c.created_at")


def exclude_busy_units(units: DataFrame, running: DataFrame) -> DataFrame:
    return units.join(running.select(*TEMPLATE), TEMPLATE, "left_anti")


def expire_stale_cursors(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Fail running cursors at least 24 h old unless the template has a fresher running one."""
    running = F.col("status") == "running"
    fresh = (ledger.filter(running & (F.col("created_at") > _cutoff(as_of))).select(*TEMPLATE).distinct()
             .withColumn("_fresh", F.lit(True)))
    out = ledger.join(fresh, TEMPLATE, "left")
    expired = running & (F.col("created_at") <= _cutoff(as_of)) & ~F.coalesce(F.col("_fresh"), F.lit(False))
    return (out.withColumn("expired", F.coalesce(expired, F.lit(False)))
            .withColumn("status", F.when(F.col("expired"), F.lit("failed")).otherwise(F.col("status")))
            .drop("_fresh"))


def merge_backfill_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply opens and progress updates (ordered by ``seq``) to the ledger.

    ``updates`` has the window key, seq, ``kind`` ('open' or 'progress'),
    ``at`` (the update time) and the progress columns.  From a window's last
    open on, the open resets the window and later updates take their latest
    non-NULL values; started_at keeps the first value ever.
    """
    last_open = updates.filter(F.col("kind") == "open").groupBy(*WINDOW).agg(
        F.max("seq").alias("_last_open"), F.min("at").alias("_first_open_at"))
    is_open = F.col("kind") == "open"
    changes = (updates.join(last_open, WINDOW, "left")
               .filter(F.col("_last_open").isNull() | (F.col("seq") >= F.col("_last_open")))
               .select(*WINDOW, "seq",
                       F.when(is_open, F.lit("running")).otherwise(F.col("status")).alias("status"),
                       F.when(is_open, F.lit(0)).otherwise(F.col("cursor_offset")).alias("cursor_offset"),
                       F.when(is_open, F.lit(0)).otherwise(F.col("processed_count")).alias("processed_count"),
                       F.when(is_open, F.lit(None)).otherwise(F.col("finished_at")).alias("finished_at"),
                       F.when(is_open, F.lit(None)).otherwise(F.col("error_message")).alias("error_message"),
                       F.when(is_open, F.col("at")).alias("created_at")))
    reset = last_open.select(*WINDOW, F.lit(True).alias("_reset"), "_first_open_at")
    state = ledger.join(reset, WINDOW, "left")
    # A reopened window forgets its stored progress; only started_at survives.
    kept_state = state.select(*WINDOW, *[F.when(F.col("_reset"), F.lit(None).cast(ledger.schema[c].dataType))
                                         .otherwise(F.col(c)).alias(c)
                                         for c in ("status", "cursor_offset", "processed_count", "finished_at",
                                                   "error_message", "created_at")])
    folded = keyed_fold(kept_state, changes.withColumn("fetched_at", F.lit(None).cast("timestamp")), WINDOW, ("seq",),
                        last_non_null=("status", "cursor_offset", "processed_count", "finished_at", "error_message",
                                       "created_at"), created=None, updated=None)
    stored_started = ledger.select(*WINDOW, F.col("started_at").alias("_stored_started"))
    return (folded.join(stored_started, WINDOW, "left").join(last_open.select(*WINDOW, "_first_open_at"), WINDOW, "left")
            .withColumn("started_at", F.coalesce("_stored_started", "_first_open_at"))
            .drop("_stored_started", "_first_open_at"))


def backfill_totals(windows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Archived and failed id counts per window, per template and overall.

    ``windows`` lists every window; ``outcomes`` has one row per listed id with
    ``archived`` true or false.  Empty windows count zero.
    """
    per_window = (outcomes.groupBy(*WINDOW).agg(F.count_if("archived").alias("archived"),
                                                F.count_if(~F.col("archived")).alias("failed")))
    w = (windows.select(*WINDOW).distinct().join(per_window, WINDOW, "left")
         .select(*WINDOW, F.coalesce("archived", F.lit(0)).alias("archived"),
                 F.coalesce("failed", F.lit(0)).alias("failed")))
    sets = w.groupingSets([WINDOW, TEMPLATE, []], *WINDOW).agg(
        F.sum("archived").cast("long").alias("archived"), F.sum("failed").cast("long").alias("failed"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, F.lit("window")).when(F.col("_gid") == 3, F.lit("template")).otherwise(
        F.lit("total"))
    return sets.select(level.alias("level"), *WINDOW, "archived", "failed")
