"""Scoring texts with a probabilistic suffix tree, beside a smoothed word count baseline.

The tree spells texts: it predicts each byte, and the space that ends a word, from as many earlier bytes as the corpus
supports.  A longer context is kept only if its next-byte distribution diverges from that of the context
without its first byte.  Distributions are smoothed towards the shorter context, and each byte is scored in the longest
kept context that ends before it.  A word's probability is the mean of its spelling's and of its share among all tokens,
so that known words profit from their counts and new ones keep a fair chance.  The end of a text has its share alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.session import materialize

from .tallies import Tally
from .tasks import bound_batches, pack
from .words import Texts, member, slices

DEPTH = 4
CODE_BITS = 6  # the most frequent bytes have a code of their own, the others share the last one
CODES = 1 << CODE_BITS
RARE = {"words": "array<long>", "nodes": "array<long>", "times": "array<int>", "spellings": "array<float>"}


class SuffixTree:
    """Kept contexts by length, as numbers of CODE_BITS a byte, and log10 probabilities of the code that follows."""

    def __init__(self, code_of: np.ndarray, byte_chances: np.ndarray):
        self.code_of, self.byte_chances = code_of, byte_chances
        self.contexts = [np.zeros(1, np.int64)]
        self.chances = np.zeros((0, CODES), np.float32)

    def states(self) -> np.ndarray:
        """The longest kept suffix of every context of DEPTH bytes."""
        table, first = np.zeros(1, np.int32), 1
        for contexts in self.contexts[1:]:
            table = np.tile(table, CODES)
            table[contexts] = np.arange(first, first + len(contexts), dtype=np.int32)
            first += len(contexts)
        return table

    def spellings(self, texts: Texts, states: np.ndarray) -> np.ndarray:
        """log10 probability of the spelling of each word."""
        if not len(texts.hashes):
            return np.zeros(0)
        letters, starts = texts.spelled()
        context = runs(letters, starts[texts.word_bounds[:-1][texts.n_words > 0]], self.code_of) >> CODE_BITS
        return np.add.reduceat(self.chances[states[context], self.code_of[letters]] + self.byte_chances[letters], starts, dtype=float)


def runs(letters: np.ndarray, begins: np.ndarray, code_of: np.ndarray) -> np.ndarray:
    """The code of each byte with those of the DEPTH before it, as one number; before a text there are spaces."""
    codes = code_of[letters].astype(np.int64)
    out = codes.copy()
    for place in range(1, DEPTH + 1):
        before = np.concatenate([np.zeros(min(place, len(codes)), np.int64), codes[:-place]])
        for i in range(place):
            at = begins + i
            before[at[at < len(codes)]] = 0
        out |= before << CODE_BITS * place
    return out


def codes_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each byte, 0 for a space, and log10 of its share among the bytes with the same code."""
    order = np.argsort(-np.where(np.arange(256) == 32, np.inf, counts), kind="stable")
    code_of = np.full(256, CODES - 1, np.uint8)
    code_of[order[:CODES - 1]] = np.arange(CODES - 1)
    rare = code_of == CODES - 1
    share = np.where(rare, (counts + 1) / (counts[rare] + 1).sum(), 1.0)
    return code_of, np.log10(share)


def survey(docs: DataFrame, frequent_share: float) -> tuple[np.ndarray, int, np.ndarray]:
    """Counts of bytes in words, the number of words, and the hashes of those that have about ``frequent_share`` of it.

    Each task names the words with that share of what it reads, so there are at most 2 / frequent_share in all.
    """
    def count(batches):
        letters, words = np.zeros(257, np.int64), Tally()  # the last one counts words
        for batch in batches:
            for texts in slices(batch.column("text"), lower=True):
                letters[:256] += np.bincount(texts.data[texts.in_word], minlength=256)
                letters[256] += len(texts.hashes)
                words.add(texts.hashes.view(np.int64))
        keys, counts = words.merge()
        often = counts >= max(2, frequent_share * counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array([True] * 257 + [False] * int(often.sum())), pa.array(np.concatenate([np.arange(257), keys[often]])),
                                          pa.array(np.concatenate([letters, counts[often]]))], ["letter", "key", "n"])

    found = materialize(docs.select("text").mapInArrow(count, "letter boolean, key long, n long").groupBy("letter", "key").agg(F.sum("n").alias("n")))
    letters = np.zeros(257, np.int64)
    for key, n in found.filter("letter").select("key", "n").collect():
        letters[key] = n
    least = frequent_share / 2 * letters[256]
    words = found.filter(~F.col("letter") & (F.col("n") >= least)).select("key").toArrow().column(0).to_numpy()
    return letters[:256], int(letters[256]), np.sort(words.view(np.uint64))


def count_all(docs: DataFrame, code_of: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Counts of runs of DEPTH + 1 codes (kind 0) and of the frequent words (kind 1): kind, key, n."""
    shared = docs.sparkSession.sparkContext.broadcast((code_of, frequent))

    def count(batches):
        codes, often = shared.value
        tallies = Tally(), Tally()
        for batch in batches:
            for texts in slices(batch.column("text"), lower=True):
                letters, starts = texts.spelled()
                tallies[0].add(runs(letters, starts[texts.word_bounds[:-1][texts.n_words > 0]], codes))
                tallies[1].add(texts.hashes[member(texts.hashes, often)].view(np.int64))
        for kind, tally in enumerate(tallies):
            for part in tally.batches(["key", "n"]):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(part.num_rows, kind, np.int32)), *part.columns], ["kind", "key", "n"])

    return materialize(docs.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))


def grow(grams: DataFrame, tree: SuffixTree, least_share: float = 5e-6, least_gain: float = 6.0, prior: float = 2.0) -> None:
    """Fill the tree from counts of runs of DEPTH + 1 codes (gram, n).

    A context stays if it has ``least_share`` of all places, which bounds their number, and if knowing it saves
    ``least_gain`` nats over the shorter context: its count times the divergence of the two distributions.
    """
    def level(depth):
        counts = grams.groupBy(F.col("gram").bitwiseAND((1 << CODE_BITS * (depth + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        context = F.shiftright("gram", CODE_BITS)
        return counts.join(counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total")), context == F.col("context"))

    above = materialize(level(0))
    total = above.agg(F.sum("n")).first()[0] or 0
    chances = np.full((1, CODES), 0.5)
    for gram, n in above.select("gram", "n").collect():
        chances[0, gram] += n
    chances /= chances.sum()
    levels = [chances]
    for depth in range(1, DEPTH + 1):
        below = materialize(level(depth))
        shorter = above.select(F.col("gram").alias("_gram"), (F.col("n") / F.col("total")).alias("_chance"))
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("_chance")))
        kept = below.filter(F.col("total") >= least_share * total).join(
            shorter, F.col("gram").bitwiseAND((1 << CODE_BITS * depth) - 1) == F.col("_gram")).groupBy("context").agg(gain.alias("gain")).filter(F.col("gain") >= least_gain)
        rows = below.join(kept.select("context"), "context").select("gram", "n").toArrow()
        gram, n = rows.column("gram").to_numpy(), rows.column("n").to_numpy()
        contexts, at = np.unique(gram >> CODE_BITS, return_inverse=True)
        # The longest kept suffix of each context gives the distribution to smooth towards.
        parents = np.zeros((len(contexts), CODES))
        parents[:] = levels[0][0]
        for length in range(1, depth):
            suffix, held = contexts & ((1 << CODE_BITS * length) - 1), tree.contexts[length]
            place = np.minimum(np.searchsorted(held, suffix), max(0, len(held) - 1))
            hit = held[place] == suffix if len(held) else np.zeros(len(suffix), bool)
            parents[hit] = levels[length][place[hit]]
        made = prior * parents
        np.add.at(made, (at, gram & (CODES - 1)), n)
        levels.append(made / np.maximum(made.sum(1, keepdims=True), 1e-300))
        tree.contexts.append(contexts)
        above = below
    tree.chances = np.log10(np.concatenate(levels)).astype(np.float32)


def mixed(count: np.ndarray, tokens: int, ends: int, spelling: np.ndarray) -> np.ndarray:
    """log10 probability of words from their counts and their spelling.

    ``ends`` of the ``tokens`` are ends of texts; both parts leave their share to them.
    """
    words = 1 - ends / max(1, tokens) if tokens > ends else 1.0
    return np.log10((count / max(1, tokens) + words * 10.0 ** np.maximum(spelling.astype(float), -300)) / 2)


SUMS = {"nodes": "array<long>", "known": "array<long>", "part": "array<double>", "score": "array<double>"}


def rate(tokens: int, ends: int, shards: int):
    """For rare words, packed by shard: what they add to the scores of each text, packed by shards of the texts.

    ``part`` sums log10 of count + 0.1.  A row without a shard says how many different words were counted.
    """
    def run(batches):
        held = {name: [] for name in RARE}
        for batch in batches:
            for name, parts in held.items():
                parts.append(batch.column(name).flatten().to_numpy())
        if not held["words"]:
            return
        word, node, times, spelling = (np.concatenate(x) for x in held.values())
        held.clear()
        order = np.lexsort((node, word))
        word, node, times, spelling = word[order], node[order], times[order], spelling[order]
        new = np.concatenate([[True], word[1:] != word[:-1]])
        total = np.add.reduceat((times >> 1) * (times & 1), np.flatnonzero(new))
        count = np.repeat(total, np.diff(np.append(np.flatnonzero(new), len(word))))
        once = new | np.concatenate([[True], node[1:] != node[:-1]])  # equal rows of the table count, but score once
        node, times, count, spelling = node[once], times[once] >> 1, count[once], spelling[once]
        nodes, at = np.unique(node, return_inverse=True)
        sums = lambda x: np.bincount(at, times * x, len(nodes))
        found = pack((nodes.view(np.uint64) % np.uint64(shards)).astype(np.int64), [
            nodes, sums(count > 0).astype(np.int64), sums(np.log10(count + 0.1)), sums(mixed(count, tokens, ends, spelling))])
        yield pa.RecordBatch.from_arrays([found[0], pa.nulls(len(found[0]), pa.int64()), *found[1:]], ["shard", "different", *SUMS])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int32()), pa.array([(total > 0).sum()]), *(pa.nulls(1, x.type) for x in found[1:])],
                                         ["shard", "different", *SUMS])
    return run


def add_up(batches):
    """In one shard of texts, the sums of each text over all words."""
    held = {name: [np.zeros(0, np.int64)] for name in SUMS}
    for batch in batches:
        for name, parts in held.items():
            parts.append(batch.column(name).flatten().to_numpy())
    nodes, *columns = (np.concatenate(x) for x in held.values())
    nodes, at = np.unique(nodes, return_inverse=True)
    known, part, score = (np.bincount(at, x, len(nodes)) for x in columns)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, known.astype(np.int64), part, score)], ["node", "_known", "_part", "_score"])


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", frequent_share: float = 5e-7) -> DataFrame:
    """Score every document with what the documents that are not held out teach.

    Returns key, held_out, n_tokens (words and the end of the text), n_known (those that occur in the texts to learn
    from), train_tokens, base_score (log10 probability of the tokens by their smoothed counts) and score (that of the
    text by counts and the suffix tree).  A to Z count as small letters; a null text is an empty one.  Counts of frequent words are sent to the tasks; entries of all others meet in shards by their hash.
    """
    bound_batches(docs)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("node"), (~F.coalesce(held_out, F.lit(False))).alias("learn"),
                       F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("key"))
    lessons = rows.filter("learn")
    ends = lessons.count()
    letters, n_words, frequent = survey(lessons, frequent_share)
    tokens = n_words + ends
    tree = SuffixTree(*codes_of(letters))
    counts = count_all(lessons, tree.code_of, frequent)
    grow(counts.filter("kind = 0").select(F.col("key").alias("gram"), "n"), tree)
    often = counts.filter("kind = 1").select("key", "n").toArrow()
    words, n = often.column("key").to_numpy().view(np.uint64), often.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    end = math.log10((ends or 0.1) / max(1, tokens))
    shared = docs.sparkSession.sparkContext.broadcast((tree, words, n))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(
        "node long, learn boolean, n_tokens long, known long, part double, score double, shard int, " + ", ".join(f"{k} {v}" for k, v in RARE.items())).fields])

    def run(batches):
        tree, words, n = shared.value
        states, types, held, size = tree.states(), to_arrow_schema(schema), [], 0

        def rows_of(**columns):
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in types], schema=types)

        def send():
            shard, *columns = (np.concatenate(x) for x in zip(*held))
            return rows_of(**dict(zip(["shard", *RARE], pack(shard, columns))))

        for batch in batches:
            nodes, learns = batch.column("node").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text"), lower=True):
                spelling, of = tree.spellings(texts, states), texts.text_of_word
                at = np.minimum(np.searchsorted(words, texts.hashes), max(0, len(words) - 1))
                hit = words[at] == texts.hashes if len(words) else np.zeros(len(at), bool)
                count, common = n[at[hit]], of[hit]
                sums = lambda x: np.bincount(common, x, len(texts))
                part = batch.slice(texts.first, len(texts))
                yield rows_of(key=part.column("key"), node=part.column("node"), learn=part.column("learn"), n_tokens=pa.array(texts.n_words + 1),
                              known=pa.array((sums(count > 0) + (ends > 0)).astype(np.int64)), part=pa.array(sums(np.log10(count + 0.1)) + np.log10(ends + 0.1)),
                              score=pa.array(sums(mixed(count, tokens, ends, spelling[hit])) + end))
                # Other words: one entry for each text and word, with twice the count and a bit for texts to learn from, and
                # the mean spelling of its occurrences.
                word, of, spelling = texts.hashes[~hit], of[~hit], spelling[~hit]
                order = np.lexsort((word, of))
                word, of, spelling = word[order], of[order], spelling[order]
                new = np.flatnonzero(np.concatenate([np.ones(min(1, len(of)), bool), (of[1:] != of[:-1]) | (word[1:] != word[:-1])]))
                times, of, word = np.diff(np.append(new, len(of))), of[new], word[new]
                spelling = np.add.reduceat(spelling, new) / times if len(new) else spelling
                held.append(((word % np.uint64(shards)).astype(np.int64), word.view(np.int64), nodes[texts.rows][of],
                             (2 * times + learns[texts.rows][of]).astype(np.int32), spelling.astype(np.float32)))
                size += len(word)
                if size > 1 << 20:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    made = materialize(rows.mapInArrow(run, schema))
    rated = materialize(made.filter("shard is not null").select("shard", *RARE).repartitionById(shards, "shard").mapInArrow(
        rate(tokens, ends, shards), "shard int, different long, " + ", ".join(f"{k} {v}" for k, v in SUMS.items())))
    rare = rated.filter("shard is not null").select("shard", *SUMS).repartitionById(shards, "shard").mapInArrow(
        add_up, "node long, _known long, _part double, _score double")
    different = int((n > 0).sum()) + (ends > 0) + (rated.agg(F.sum("different")).first()[0] or 0)
    floor = math.log10(tokens + 0.1 * (different + 1))
    both = lambda c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))
    return made.filter("shard is null").join(rare, "node", "left").select(
        F.col("key").alias(key), (~F.col("learn")).alias("held_out"), "n_tokens", both("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (both("part") - F.col("n_tokens") * floor).alias("base_score"), both("score").alias("score"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0)
