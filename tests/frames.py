"""Helpers to compare DataFrames with expected rows."""

from __future__ import annotations

import math
from datetime import datetime

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df, columns=None) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples of plain values."""
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
