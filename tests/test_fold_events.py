"""The keyed fold and change-event operators, checked against plain-Python versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from sluice.operators.fold import keyed_fold

T0 = datetime(2026, 2, 1)


def _fold_rows(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, a string, b string, fetched_at timestamp")


def _brute_fold(rows):
    out = {}
    for k, seq, a, b, t in sorted(rows, key=lambda r: (r[0], r[1])):
        cur = out.setdefault(k, {"a": None, "b": None, "created_at": t})
        if a is not None:
            cur["a"] = a
        if b is not None:
            cur["b"] = b
        cur["updated_at"] = t
    return out


def test_keyed_fold_keeps_latest_non_null(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xyz"), i, rng.choice(["a1", "a2", None]), rng.choice(["b1", None, None]),
             T0 + timedelta(minutes=i)) for i in range(60)]
    rng.shuffle(rows)
    got = keyed_fold(None, _fold_rows(spark, rows), ["k"], ["seq"], last_non_null=("a", "b")).collect()
    assert {r["k"]: {"a": r["a"], "b": r["b"], "created_at": r["created_at"], "updated_at": r["updated_at"]}
            for r in got} == _brute_fold(rows)


def test_keyed_fold_in_batches_equals_at_once(spark):
    rows = [("x", 1, "a1", None, T0), ("x", 2, None, "b1", T0 + timedelta(hours=1)),
            ("y", 3, "a9", "b9", T0), ("x", 4, "a2", None, T0 + timedelta(hours=2)),
            ("y", 5, None, None, T0 + timedelta(hours=3))]
    once = keyed_fold(None, _fold_rows(spark, rows), ["k"], ["seq"], last_non_null=("a", "b"))
    first = keyed_fold(None, _fold_rows(spark, rows[:2]), ["k"], ["seq"], last_non_null=("a", "b"))
    both = keyed_fold(first, _fold_rows(spark, rows[2:]), ["k"], ["seq"], last_non_null=("a", "b"))
    cols = ["k", "a", "b", "created_at", "updated_at"]
    assert sorted(once.select(*cols).collect()) == sorted(both.select(*cols).collect())
