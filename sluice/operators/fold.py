"""The keyed fold: merge a batch of changes into a keyed state table.

State rows and change rows are unioned and grouped once by the natural key;
each column then takes its rule:

* last non-NULL: ``max_by(c, when(c is not null, order))``
* first:         ``min_by(c, order)``
* maximum:       ``max(c)``
* kept:          the state's value only

State rows sort before every change, so folding consecutive batches into the
previous result equals folding them all at once.  All rules are ordinary
aggregates, so Spark aggregates partially before the shuffle and a hot key
sends one partial row per map task rather than all of its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_fold_order"
IS_STATE = "_fold_is_state"


def keyed_fold(state: DataFrame | None, changes: DataFrame, keys: Sequence[str], order: Sequence[str], *,
               last_non_null: Sequence[str] = (), first: Sequence[str] = (), maximum: Sequence[str] = (),
               kept: dict[str, Column] | None = None, created: str | None = "created_at",
               updated: str | None = "updated_at", change_time: str = "fetched_at") -> DataFrame:
    """Fold ``changes`` (ordered by ``order``) into ``state`` keyed by ``keys``.

    ``kept`` maps a state-only column to its value for keys new in this batch.
    ``created`` takes the first change's ``change_time`` (or the stored value);
    ``updated`` the last one's.
    """
    kept = kept or {}
    order_cols = [F.col(c) for c in order]
    ch = changes.withColumn(ORDER, F.struct(F.lit(1).alias("_b"), *order_cols)).withColumn(IS_STATE, F.lit(False))
    if created:
        ch = ch.withColumn(created, F.col(change_time))
    if updated:
        ch = ch.withColumn(updated, F.col(change_time))
    stored = list(kept) if state is not None else []
    for name in stored:
        ch = ch.withColumn(name, F.lit(None).cast(state.schema[name].dataType))
    cols = list(keys) + list(last_non_null) + list(first) + list(maximum) + stored
    cols += [c for c in (created, updated) if c]
    ch = ch.select(*cols, ORDER, IS_STATE)
    if state is not None:
        null_order = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order]
        st = (state.withColumn(ORDER, F.struct(F.lit(0).alias("_b"), *null_order))
              .withColumn(IS_STATE, F.lit(True)).select(*cols, ORDER, IS_STATE))
        rows = st.unionByName(ch)
    else:
        rows = ch
    o = F.col(ORDER)
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), o)).alias(c) for c in last_non_null]
    aggs += [F.min_by(c, o).alias(c) for c in first]
    aggs += [F.max(c).alias(c) for c in maximum]
    if state is not None:
        aggs += [F.coalesce(F.max_by(c, F.when(F.col(IS_STATE), o)), default).alias(c) for c, default in kept.items()]
    else:
        aggs += [F.first(default).alias(c) for c, default in kept.items()]
    if created:
        aggs.append(F.min_by(created, o).alias(created))
    if updated:
        aggs.append(F.max_by(updated, o).alias(updated))
    return rows.groupBy(*keys).agg(*aggs)
