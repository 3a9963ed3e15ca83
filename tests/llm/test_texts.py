"""Words, quality rules, text scores, passages and near duplicates against plain versions, on small odd rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import near_duplicates, perplexity, quality, repeated_passages, suffix_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, node int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    """Invented words; equal seeds give equal texts."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:5] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, copies, an edited copy, a shared passage, a very long text, repeated rows,
    and columns with the names that operators use inside."""
    base, passage = prose("a", 200).split(), prose("p", 20)
    edited = base[:100] + ["new"] + base[101:]
    texts = [None, "", " \n\t ", "one", "one", " ".join(base), " ".join(base), " ".join(edited), f"{prose('b', 40)} {passage}\n{prose('c', 9)}",
             f"{passage} {prose('d', 30)}", prose("long", 30_000), "la\nla\n la\nla", "Ünï %%% côde\x0bx\x1cy"]
    rows = [(i, t, None if i % 5 == 0 else "en", None, None, "s", 1) for i, t in enumerate(texts)]
    rows += [rows[8], (None, " ".join(base), None, "x", 3, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages(docs):
    last = 2**63 - 1
    rows = [(last if r.doc_id is None else r.doc_id, words(r.text)) for r in docs.collect()]
    first = {}
    for key, w in rows:
        for i in range(len(w) - 12):
            run = tuple(w[i:i + 13])
            first[run] = min(first.get(run, last), key)
    expected = []
    for key, w in rows:
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < key for j in range(i, i + 13)}
        expected.append((key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    left = repeated_passages.without_repeats(docs)
    assert "score" in left.columns and "text" not in left.columns
    got = [(last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in left.collect()]
    assert sorted(got) == sorted(expected)


def test_passages_leave_line_breaks(spark):
    """Made-up texts that share a passage of 20 words."""
    passage = prose("p", 20)
    rows = [(1, f"{passage}."), (2, f" {passage}\tone  two\n\nthree\n"), (3, f"one\n two \n{passage}\n\nthree"), (4, f"a\r\nb {passage}\n"), (5, passage)]
    left = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), spacing=True)
    last = passage.split()[-1]
    assert {r.doc_id: r.kept for r in left.collect()} == {
        1: f"{passage}.", 2: f"{last}\tone  two\n\nthree", 3: "one\n two \nthree", 4: "a\r\nb", 5: ""}


def test_anchors_are_marked_side_by_side(spark, docs):
    """Not with one job for each part of the filter."""
    texts, context = docs.select(F.xxhash64("text").alias("node"), "text"), spark.sparkContext
    context.setJobGroup("anchors", "mark shared anchors")
    try:
        marked = repeated_passages.shared_anchors(texts)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert marked.any() and len(context.statusTracker().getJobIdsForGroup("anchors")) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_near_duplicates(docs):
    groups = {(r.doc_id, r.group_id) for r in near_duplicates.groups(docs).collect()}
    assert {g for d, g in groups if d in (5, 6, 7, None)} == {5}
    assert {(d, g) for d, g in groups if d in (0, 1, 2, 3, 4, 8, 9)} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (8, 8), (9, 9)}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 8, 9, 10, 11, 12]


def test_comparing_texts_writes_none(docs, monkeypatch):
    """Texts go to their comparison in one shuffle; only keys, sketches and similarities are written."""
    written, write = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df: written.extend(df.columns) or write(df))
    near_duplicates.groups(docs).count()
    assert "similarity" in written and not any(c.startswith("text") for c in written)


def test_packed_keys_come_back():
    for n in (0, 1, 1000):
        keys = np.sort(np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32))
        assert (near_duplicates.unpack_keys(near_duplicates.pack_keys(keys)) == keys).all()


def test_near_duplicates_from_one_template(spark):
    """Made-up texts: 300 fill the same template in their own way, and each has one near copy."""
    template, texts = prose("template", 240).split(), []
    for i in range(300):
        own = [f"{w}-{i}" if j % 40 == 5 else w for j, w in enumerate(template)]
        copy = [f"{w}-copy" if j % 60 == 25 else w for j, w in enumerate(own)]
        texts += [" ".join(own), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    parts = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(parts):
        for j in range(i):
            if len(a & parts[j]) >= 0.8 * len(a | parts[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) == 300
    assert {r.doc_id: r.group_id for r in near_duplicates.groups(docs).collect()} == dict(enumerate(group))


def test_rare_grams_count(docs):
    """Perplexities are the same whether tasks hold all n-grams or only the frequent ones."""
    every, few = (perplexity.train(docs, least_share=share) for share in (0, 1e-3))
    assert len(few.keys[-1]) < len(every.keys[-1]) / 2
    whole, split = (sorted((r.n_words, r.perplexity) for r in perplexity.judge(docs, m, ["doc_id"]).collect()) for m in (every, few))
    assert len(whole) == 15 and np.allclose(whole, split, rtol=1e-9)


def test_quality_measures(docs):
    got = {r.doc_id: r for r in perplexity.judge(docs, perplexity.train(docs), ["doc_id"]).collect()}
    assert len(got) == 14
    for r in docs.collect():
        text, w, seen, again = r.text or "", words(r.text), set(), 0
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeats = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        m = got[r.doc_id]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), again, len(repeats))
        assert m.base_failed == (len(w) < 20 or 100 * len(repeats) > 30 * len(w)) and not (m.kept and m.base_failed)


def test_text_scores(docs):
    held = F.col("doc_id") % 3 == 0
    counts = Counter()
    rows = docs.collect()
    lower = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(t)]
    for r in rows:
        if r.doc_id is None or r.doc_id % 3:
            counts.update([*lower(r.text), None])
    total = sum(counts.values())
    expected = {}
    for r in rows:
        tokens = [*lower(r.text), None]
        expected[r.doc_id] = (len(tokens), sum(counts[t] > 0 for t in tokens),
                              sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
    got = suffix_tree.score(docs, held).collect()
    assert len(got) == len(rows)
    for r in got:
        n, known, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_word_chances_add_up():
    """Three words with the counts 5, 2 and 0, whose spellings have all the probability, and 3 ends of texts."""
    chances = 10 ** suffix_tree.mixed(np.array([5, 2, 0]), 10, 3, np.log10([0.5, 0.2, 0.3]))
    assert chances.sum() + 3 / 10 == pytest.approx(1)


def test_quality_classifier(spark):
    """Made-up texts: plain words are good, words with marks are bad; every other label is held out."""
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "%%% "), 90 if i % 2 else None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels, metadata=["n_chars"]), ["doc_id"]).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 400, 2))
    assert 0 <= scores[1000] <= 1 and scores[1000] == scores[1001]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.without_repeats(none).count() == 0
    assert near_duplicates.groups(none).count() == 0
    assert perplexity.judge(none, perplexity.train(none), ["doc_id"]).count() == 0
    assert suffix_tree.score(none, F.lit(False)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(none, quality.train(none, labels), ["doc_id"]).count() == 0
