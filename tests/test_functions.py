"""Column helpers: strict JSON typing and the API's mixed time encodings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.timestamps import parse_api_time


def test_parse_api_time_forms(spark):
    cases = [
        ("1783072800000", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03T10:00Z", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03 18:00:00", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03 18:00", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03T18:00:00", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03T12:00:00+02:00", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03T10:00:00.123Z", datetime(2026, 7, 3, 10, 0, 0, 123000)),
        ("1783072800000.9", datetime(2026, 7, 3, 10, 0)),
        ("2026-07-03", datetime(2026, 7, 3, 0, 0)),
        ("10:00:00", None),
        ("n/a", None),
        ("", None),
        ("0", None),
        ("1d", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_api_time(F.col("t")).alias("ts")).collect()}
    for text, expected in cases:
        assert got[text] == expected, text


def test_parse_api_time_other_zone(spark):
    df = spark.createDataFrame([("2026-01-15 09:30:00",)], "t string")
    got = df.select(parse_api_time(F.col("t"), "UTC").alias("ts")).first()["ts"]
    assert got == datetime(2026, 1, 15, 9, 30)


def test_has_kind_tells_absent_null_string_and_number(spark):
    df = spark.createDataFrame([('{"a": "x"}',), ('{"a": null}',), ('{"a": 5}',), ('{"b": 1}',),
                                ('{"a": {"c": 1}}',), ('{"a": [1, 2]}',), ('{"a": 1.5}',)], "j string")
    v = J.parse(F.col("j"))
    got = df.select("j", J.top_kind(v, "$.a").alias("k"),
                    J.has_kind(v, "$.a", ("STRING", "VOID")).alias("opt"),
                    J.has_kind(v, "$.a", ("STRING",), optional=False).alias("req")).collect()
    by = {r["j"]: (r["k"], r["opt"], r["req"]) for r in got}
    assert by['{"a": "x"}'] == ("STRING", True, True)
    assert by['{"a": null}'] == ("VOID", True, False)
    assert by['{"a": 5}'] == ("BIGINT", False, False)
    assert by['{"b": 1}'] == (None, True, False)
    assert by['{"a": {"c": 1}}'][0] == "OBJECT"
    assert by['{"a": [1, 2]}'][0] == "ARRAY"
    assert by['{"a": 1.5}'][0].startswith("DECIMAL")


def test_bind_evaluates_value_for_body(spark):
    df = spark.createDataFrame([('{"a": "x", "b": 2}',), ("not json",)], "j string")
    out = df.select(J.bind(J.parse(F.col("j")), lambda v: F.concat_ws("|", J.text(v, "$.a"), J.text(v, "$.b")))
                    .alias("o")).collect()
    assert sorted(r["o"] for r in out) == ["", "x|2"]


def test_duplicate_keys_keep_the_last(spark):
    df = spark.createDataFrame([('{"a": "first", "a": "last"}',)], "j string")
    assert df.select(J.text(J.parse(F.col("j")), "$.a").alias("a")).first()["a"] == "last"
