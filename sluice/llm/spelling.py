"""Spelling variants: words one letter apart from a much more frequent word lead to it.

Near words are found with a bit-sliced index.  Every pair (position, letter) has a bitset of the words that hold that
letter there.  A word is looked up letter by letter for all words of a group at once: one bitset keeps the words that
agree so far, three more those that agree but for one replaced, added or dropped letter, the last two by reading the
index one position further on or back.

Two words one letter apart share the first or the last half of the shorter one's letters.  So the vocabulary is dealt
into groups by the hashes of those halves, and a pair is never missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sluice.session import materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
GROUP_WORDS = 1 << 12
BLOCK_WORDS = 1 << 14
MATRIX_WORDS = 1 << 17
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame, pattern: str = LATIN_WORD, min_letters: int = 5, min_count: int = 3, text: str = "text") -> DataFrame:
    """Words of whole texts, with A to Z in lower case, and how often they occur: columns word, n."""
    words = F.regexp_extract_all(F.translate(F.col(text), CAPITALS, SMALL), F.lit(pattern), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .filter((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)))


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one letter apart from each word, and the most frequent of these.

    ``words`` has distinct ``word`` and ``n``.  Returns word, n_near, near (ties: smallest in code-point order) and near_n,
    for words with at least one near word.  A group above ``BLOCK_WORDS`` is split into blocks, and each pair of blocks
    is compared in a task of its own.
    """
    buckets = 1 + words.count() // GROUP_WORDS
    size, half = F.char_length("word"), F.expr("shorter div 2")
    placed = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).filter("shorter > 0")
              .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("start")))
    shared = F.when(F.col("start"), F.substr("word", F.lit(1), half)).otherwise(F.substr("word", size - half + 1))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64(shared), F.lit(buckets)))
    group = ["start", "shorter", "bucket"]
    large = placed.groupBy(*group).count().filter(F.col("count") > BLOCK_WORDS).select(
        *group, F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    split = placed.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    split = split.select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")
    found = split.groupBy(*group, "low", "high").applyInArrow(_near_in_group, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def _near_in_group(table: pa.Table) -> pa.Table:
    """Near words within one group; bits stand in order of frequency, so the first one set is the most frequent."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, counts, block = table["word"], table["n"].to_numpy(), table["block"].to_numpy()
    start, shorter = table["start"][0].as_py(), table["shorter"][0].as_py()
    sizes = pc.utf8_length(words).to_numpy()
    letters, codes = np.unique(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    places, row = np.unique((np.arange(len(codes)) - first[word]) * len(letters) + codes, return_inverse=True)
    row_of = np.zeros((shorter + 2) * len(letters), np.int64)  # row 0 stands for letters that no word has at a place
    row_of[places] = np.arange(1, len(places) + 1)
    row_of = row_of.reshape(shorter + 2, len(letters))
    held = np.zeros((len(places) + 1, -(-len(sizes) // 64) * 64), bool)
    held[row + 1, word] = True
    index = _bits(held)
    pad = held.shape[1] - len(sizes)
    short, long = _bits(np.pad(sizes == shorter, (0, pad))), _bits(np.pad(sizes > shorter, (0, pad)))
    apart = len(np.unique(block)) > 1 or table["low"][0] != table["high"][0]
    out = []
    for size, at_once in ((n, max(1, MATRIX_WORDS // index.shape[1])) for n in (shorter, shorter + 1)):
        mine = np.flatnonzero(sizes == size)
        for i in range(0, len(mine), at_once):
            asked = mine[i:i + at_once]
            near, same = _one_error(index, row_of, codes[first[asked][:, None] + np.arange(size)], shorter // 2, short, long, size == shorter)
            near &= same if start else ~same
            if apart:
                near &= _bits(np.pad(block[asked][:, None] != block[None, :], ((0, 0), (0, pad))))
            n_near = np.bitwise_count(near).sum(1, dtype=np.int64)
            hit = np.flatnonzero(n_near)
            place = (near[hit] != 0).argmax(1)
            lowest = near[hit, place]
            best = place * 64 + np.bitwise_count((lowest & -lowest) - np.uint64(1))
            out.append((asked[hit], n_near[hit], best))
    asked, n_near, best = (np.concatenate(x).astype(np.int64) for x in zip(*out))
    return pa.table({"word": words.take(pa.array(asked)), "n_near": n_near, "near": words.take(pa.array(best)), "near_n": counts[best]})


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def _one_error(index, row_of, asked, half, short, long, is_short):
    """Bitsets of the words one letter apart from each asked word, and of those that share its first ``half`` letters.

    Pairs of two longer words are left out: they belong to another group.
    """
    exact = np.full((len(asked), index.shape[1]), ~np.uint64(0))
    replaced, added, dropped = (np.zeros_like(exact) for _ in range(3))
    same = exact.copy()
    for i in range(asked.shape[1]):
        letter = asked[:, i]
        here = index[row_of[i, letter]]
        if is_short:
            replaced = (replaced & here) | (exact & ~here)
            added = (added | exact) & index[row_of[i + 1, letter]]
        else:
            dropped = exact | (dropped & index[row_of[i - 1, letter]]) if i else exact.copy()
        exact &= here
        if i + 1 == half:
            same = exact.copy()
    return (replaced & short) | ((added | exact) & long) if is_short else dropped & short, same


def variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Each word's form, the most frequent near word if that is ``ratio`` times as frequent, and the root forms lead to.

    ``words`` has distinct ``word`` and ``n``; other columns are ignored.  Returns word, form, root, n, n_near and form_n.
    A word without a form is its own root.  An empty table gives an empty one.
    """
    words = materialize(words.select("word", "n"))
    found = words.join(near_words(words), "word", "left")
    leads = F.col("near_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("near")).alias("form"),
                                     F.when(leads, F.col("near_n")).alias("form_n")))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how far a word has followed its forms
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
