"""Weekly template activity against a plain-Python count."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from sluice.plans.reads import weekly_activity


def test_weekly_activity_matches_counting(spark):
    rng = random.Random(11)
    rows = []
    for i in range(200):
        created = datetime(2026, 1, 1) + timedelta(hours=rng.randint(0, 24 * 120)) if rng.random() > 0.05 else None
        finished = created + timedelta(hours=rng.randint(1, 400)) if created and rng.random() > 0.3 else None
        deleted = datetime(2026, 6, 1) if rng.random() < 0.1 else None
        rows.append((rng.choice(["c1", "c2"]), rng.choice(["P1", "P2", "P3"]), created, finished, deleted))
    df = spark.createDataFrame(rows, "corp_id string, process_code string, create_time timestamp, "
                                     "finish_time timestamp, deleted_at timestamp")

    def monday(t):
        d = datetime(t.year, t.month, t.day)
        return d - timedelta(days=d.weekday())

    started, finished = Counter(), Counter()
    for corp, code, c, f, deleted in rows:
        if deleted is not None:
            continue
        if c is not None:
            started[(corp, code, monday(c))] += 1
        if f is not None:
            finished[(corp, code, monday(f))] += 1
    expected = {k: (started[k], finished[k]) for k in set(started) | set(finished)}
    got = {(r["corp_id"], r["process_code"], r["week_start"]): (r["started"], r["finished"])
           for r in weekly_activity(df).collect()}
    assert got == expected
