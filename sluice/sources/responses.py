"""Classification of landed API responses.

Every landed response table shares one shape: request keys, ``seq``,
``fetched_at``, the raw ``body`` text and a transport ``error``.  These helpers
parse the body once into a VARIANT and decide whether the request succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions import json as J


def body_variant(body: str = "body") -> Column:
    return J.parse(F.col(body))


def errcode_failed(v: Column) -> Column:
    """True when the body carries an ``errcode`` other than 0."""
    k = J.kind(v, "$.errcode")
    code = J.text(v, "$.errcode")
    return F.coalesce(k.isNotNull() & (k != "VOID") & ~F.coalesce(code.isin("0", "0.0"), F.lit(False)),
                      F.lit(False))


def request_ok(v: Column, error: str = "error") -> Column:
    """Transport succeeded, body is a JSON object and no API error code."""
    return F.col(error).isNull() & J.is_object(v) & ~errcode_failed(v)
