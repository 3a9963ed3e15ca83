"""The template catalog: upserts, reconciliation with remote listings, soft deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.fold import keyed_fold

TEMPLATE_KEY = ["corp_id", "process_code"]


def merge_templates(state: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert listing items (ordered by listing seq, then position).

    name takes the latest non-NULL value; enabled, is_deleted, remark and
    last_sync_at keep stored values (new rows: true, false, NULL, NULL).
    """
    return keyed_fold(state, items, TEMPLATE_KEY, ("seq", "pos"), last_non_null=("name",),
                      kept={"enabled": F.lit(True), "is_deleted": F.lit(False),
                            "remark": F.lit(None).cast("string"), "last_sync_at": F.lit(None).cast("timestamp")})


def _compare(state: DataFrame, remote: DataFrame, listed_tenants: DataFrame) -> DataFrame:
    """Full outer join of stored and remote templates, flagged by side."""
    s = state.withColumn("_stored", F.lit(True))
    r = remote.withColumn("_remote", F.lit(True))
    tenants = listed_tenants.select("corp_id", F.lit(True).alias("_listed"))
    return (s.join(r, TEMPLATE_KEY, "full_outer").join(tenants, "corp_id", "left")
            .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
            .withColumn("_remote", F.coalesce("_remote", F.lit(False)))
            .withColumn("_listed", F.coalesce("_listed", F.lit(False))))


def _renamed(c: DataFrame) -> Column:
    return (c["_stored"] & c["_remote"] & (F.col("remote_name") != "")
            & ~F.coalesce(F.col("name") == F.col("remote_name"), F.lit(False)))


def reconcile_templates(state: DataFrame, remote: DataFrame, listed_tenants: DataFrame, as_of: Column,
                        revive: bool = False, delete_missing: bool = True) -> DataFrame:
    """Reconcile stored templates with each tenant's latest successful listing.

    Remote only: inserted.  Both: renamed when the remote name is non-empty and
    differs.  Stored only: soft-deleted (when ``delete_missing``).  Tenants
    without a successful listing are untouched; enabled never changes.
    """
    c = _compare(state, remote, listed_tenants)
    stored, rem, listed = F.col("_stored"), F.col("_remote"), F.col("_listed")
    renamed = _renamed(c)
    action = (F.when(~listed, F.lit("untouched"))
              .when(~stored, F.lit("inserted"))
              .when(renamed, F.lit("renamed"))
              .when(rem, F.lit("unchanged"))
              .otherwise(F.lit("deleted" if delete_missing else "unchanged")))
    c = c.withColumn("action", action)
    a = F.col("action")
    revived = F.lit(revive) & stored & rem & F.coalesce(F.col("is_deleted"), F.lit(False))
    is_deleted = (F.when(a == "inserted", F.lit(False))
                  .when(a == "deleted", F.lit(True))
                  .when(revived, F.lit(False))
                  .otherwise(F.col("is_deleted")))
    touched = a.isin("inserted", "renamed", "deleted") | revived
    return c.select(
        *TEMPLATE_KEY,
        F.when(a.isin("inserted", "renamed"), F.col("remote_name")).otherwise(F.col("name")).alias("name"),
        F.when(a == "inserted", F.lit(True)).otherwise(F.col("enabled")).alias("enabled"),
        is_deleted.alias("is_deleted"),
        "action",
        F.when(a == "inserted", F.lit(None).cast("string")).otherwise(F.col("remark")).alias("remark"),
        F.col("last_sync_at"),
        F.when(a == "inserted", as_of).otherwise(F.col("created_at")).alias("created_at"),
        F.when(touched, as_of).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def fill_template_names(state: DataFrame, remote: DataFrame) -> DataFrame:
    """Fill NULL or '' stored names from the latest listing; never insert or rename."""
    joined = state.join(remote.select(*TEMPLATE_KEY, "remote_name"), TEMPLATE_KEY, "left")
    fill = ((F.col("name").isNull() | (F.col("name") == "")) & F.col("remote_name").isNotNull()
            & (F.col("remote_name") != ""))
    return (joined.withColumn("filled", F.coalesce(fill, F.lit(False)))
            .withColumn("name", F.when(F.col("filled"), F.col("remote_name")).otherwise(F.col("name")))
            .drop("remote_name"))


def soft_delete_templates(state: DataFrame, keys: DataFrame, as_of: Column) -> DataFrame:
    """Set is_deleted (and updated_at) on keyed templates; idempotent."""
    k = keys.select(*TEMPLATE_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = state.join(k, TEMPLATE_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (joined.withColumn("is_deleted", F.when(hit, F.lit(True)).otherwise(F.col("is_deleted")))
            .withColumn("updated_at", F.when(hit, as_of).otherwise(F.col("updated_at"))).drop("_hit"))


def stamp_last_sync(state: DataFrame, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Set last_sync_at and updated_at on templates with any ledger row; never insert."""
    synced = ledger.select(*TEMPLATE_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = state.join(synced, TEMPLATE_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (joined.withColumn("last_sync_at", F.when(hit, as_of).otherwise(F.col("last_sync_at")))
            .withColumn("updated_at", F.when(hit, as_of).otherwise(F.col("updated_at"))).drop("_hit"))
