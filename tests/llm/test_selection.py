"""Shards, source mix, BPE, URL rules, vector search and the pipeline on small rows."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import bpe, mixing, shards, top_vectors, url_rules


def test_water_filling():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert mixing.water_fill([10, 0], [1, 1], 100, 2) == [20, 0]
    assert mixing.water_fill([], [], 0, 2) == []


def test_mix_meets_targets(spark):
    rows = [(i, None if i == 7 else "w " * (i % 50), (None, "a", "b", "b")[i % 4], "clash") for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string, size string")
    made = mixing.mix(docs, lambda place, _: (5, 2, 1)[place % 3], share=1.5)
    got = made.collect()
    assert len(got) == 405
    for source in (None, "a", "b"):
        mine = [r for r in got if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=3)
        assert all(r.taken <= 2 * r.size for r in mine) and mine[0].source_size == sum(r.size for r in mine)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix(docs, lambda place, _: (5, 2, 1)[place % 3], share=1.5).collect()))
    repeated = mixing.repeat(made)
    assert repeated.agg(F.sum(F.size(F.filter(F.split("text", " "), lambda w: w != "")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix(docs.limit(0), lambda *_: 1).count() == 0


def test_pipeline_mixes_whole_texts(spark):
    """Made-up texts of two lines; no source's target is a whole number of them."""
    import corpus_pipeline

    texts = {i: f"{i} first line\nand {'more ' * (i % 7 + 20)}" for i in range(90)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3], len(t)) for i, t in texts.items()], "doc_id long, text string, source string, n_chars long")
    cut = mixing.mix(docs, lambda place, _: (5, 2, 1)[place % 3], share=1.5).collect()
    assert any(r.part for r in cut)
    got = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] for r in got)
    for source in "abc":
        target = next(r.target for r in cut if r.source == source)
        assert sum(len(r.text.split()) for r in got if r.source == source) == pytest.approx(target, abs=16)


def test_pipeline_stages_keep_clashing_columns(spark):
    """Made-up documents with columns that have the names which stages use inside, and a map."""
    import corpus_pipeline

    names = ["size", "target", "copies", "n_words", "_node", "_score", "kept"]
    rows = [(i, "ab"[i % 2], "en", f"{i} " * 20 + "\nend", 70, *(f"{n}{i}" for n in names), {"k": i}) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names) + ", more map<string,int>")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.new_passages, corpus_pipeline.mixed_sources):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        found = got.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names) and all(r.more == {"k": r.doc_id} for r in found)


def test_equal_rows_share_a_shard(spark):
    """Groups of five among rows of one size, so that medians fall into groups; one group is as large as two shards."""
    rows = [(i, 9, i // 5 if i < 3000 else -1) for i in range(4000)]
    got = shards.kd_shards(spark.createDataFrame(rows, "id long, size long, same long"), ["size"], "size", "same", 4000 * 9 / 8).collect()
    where = {}
    for r in got:
        where.setdefault(r.same, []).append(r.shard)
    assert len(set(where.pop(-1))) > 1 and all(len(set(w)) == 1 for w in where.values())
    held = [r.shard for r in got]
    assert all(held.count(s) == pytest.approx(500, rel=0.04) for s in range(8))


def test_shards_are_even(spark):
    rows = [(i, 10 if i % 3 else i % 97, i % 7, 5 if i % 3 else i) for i in range(5000)] + [(None, None, 1, None)] * 2
    table = spark.createDataFrame(rows, "id long, a long, size long, same long")
    got = shards.kd_shards(table, ["a"], "size", "same", sum(r[2] for r in rows) / 8).collect()
    assert len(got) == len(rows) and {r.shard for r in got} == set(range(8))
    for shard in range(8):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert sum(r["size"] for r in mine) == pytest.approx(sum(r[2] for r in rows) / 8, rel=0.03)
    assert shards.kd_shards(table.limit(0), ["a"], "size", "same", 1).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_bpe_matches_the_library(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " ", "  two  spaces \n and\n\nlines ", "a<|endoftext|> b", "it's 42€ – ünï x   y\x1c z", "word " * 3000, "漢字 🙂 end "]
    tokenizer = bpe.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.encode(docs, tokenizer, ["doc_id"])
    for r in bpe.decode(encoded, tokenizer, ["doc_id", "ids"]).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert bpe.encode(docs.limit(0), tokenizer, ["doc_id"]).count() == 0


def test_url_rules(spark):
    """Invented addresses."""
    cases = {None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"), "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
             "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"), "http://x.net": ("x.net", "", None, "allow"),
             "ftp://my-casino.com/": ("my-casino.com", "/", "casino", "block"), "http://casinos.com/": ("casinos.com", "/", None, "allow")}
    rules = [url_rules.site_rule(*x) for x in url_rules.SITES.items()] + [url_rules.word_rule("casino")]
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, host string")
    got = url_rules.judge(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)


def test_top_vectors(spark):
    vectors = [(i, [math.sin(i // 3 * j) * 3 for j in range(1, 6)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 5), (303, [float("inf")]), (None, [1.0] * 5), (304, []), (306, [9e5] * 5), (5, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in [*vectors, *odd[5:]]]
    expected = []
    for q, v in {i: v for i, v in good if i % 20 == 0}.items():
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)[:7]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_vectors.top_products(table, F.col("vec_id") % 20 == 0, 7).collect())) == sorted(expected)
    assert top_vectors.top_products(table.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_pipeline(spark, small):
    import corpus_pipeline

    got = corpus_pipeline.run(spark, small)
    assert got.count() > 0 and got.filter("not decodes").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_tokens_decode_in_a_stage_of_their_own(spark):
    """Encoding and decoding never hold a Python process each in the same task."""
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a", "en", "two words"), (2, None, None, None)], "doc_id long, source string, lang string, text string")
    made = corpus_pipeline.tokens(spark, docs, "")
    assert made._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.decodes for r in made.collect()} == {1: True, 2: True}


def test_components_plan_stays_small(spark, monkeypatch):
    """Chains and a hub come down to their smallest nodes, and each round reads its edges only a few times."""
    from sluice.llm import components as module

    read, kept = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda df: read.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")) or kept(df))
    edges = [(i, i + 1) for i in range(100, 120)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, 7), (300, 299), (299, 300)]
    got = {(r.node, r.root) for r in module.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(100, 121)} | {(i, 1) for i in (1, 7, *range(200, 260))} | {(299, 299), (300, 299)}
    assert len(read) > 2 and 0 < max(read[1:]) <= 4


def test_tasks_return_memory(spark, monkeypatch):
    """A finished task gives back what it freed, even if a later block of memory is still in use."""
    from sluice.llm import tasks

    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
    docs, runs, last = spark.range(1), [], []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, run, schema: runs.append(run))

    def start():
        held = [np.ones(8000) for _ in range(4000)]
        last.append(np.ones(8000))
        return lambda batch: [[len(held)]]

    tasks.annotate(docs, ["id"], "n int", start)
    before = resident()
    assert [b.to_pydict() for b in runs[0]([pa.RecordBatch.from_pydict({"id": [0]})])] == [{"id": [0], "n": [4000]}]
    assert resident() - before < 60
