"""Running vectorised text functions over a table."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> None:
    """Hand texts to Python in batches of a few megabytes, from now on in this session."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def return_memory() -> None:
    """Give freed memory back to the system.

    Executors keep Python processes for later tasks.  Without this, each goes on holding the most that any of its tasks took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def annotate(df: DataFrame, keep: list[str], fields: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
             needs: list[str] = ()) -> DataFrame:
    """The columns ``keep`` of ``df`` and new columns ``fields`` (a DDL string) computed batch by batch.

    ``start`` runs once in each task and returns the function that turns a batch, which holds ``keep`` and
    ``needs``, into the new columns.  A kept column with the name of a new one gives way to it.
    """
    bound_batches(df)
    new = T.StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    source = df.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, *needs])))
    schema = T.StructType([source.schema[c] for c in keep] + new.fields)

    def run(batches):
        types = to_arrow_schema(new).types
        names, function = schema.names, start()
        for batch in batches:
            if batch.num_rows:
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(function(batch), types)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, names=names)
        function = batch = made = None
        return_memory()

    return source.mapInArrow(run, schema)


def pack(shard: np.ndarray, columns: list[np.ndarray]) -> list[pa.Array]:
    """One row for each shard that occurs: its number, and a list of its values from each column."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    bounds = np.append(cuts, len(order)).astype(np.int32)
    return [pa.array(shard[order][cuts].astype(np.int32)), *(pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in columns)]
