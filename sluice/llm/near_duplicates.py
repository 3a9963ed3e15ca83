"""Near-duplicate documents by order MinHash and banded alignment.

Every text becomes a sequence of shingles of five words.  A repeated shingle is labelled with its occurrence number,
so that the shingles of one text are all different.  Each of several sketches draws the two smallest shingles under
its own random order and keeps them in text order: two texts share a sketch often only if they have most shingles in
common and in the same order.  Texts that share a sketch are compared by aligning their shingles.

Sketches settle large groups with few comparisons but can miss a link.  The rest is found exactly: if every text lists
its shingles from rare to common, two similar texts share one among the first of both.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.session import materialize

from .components import components
from .tasks import annotate, bound_batches
from .words import mix, repeated, slices, spread

SHINGLE_WORDS = 5
SKETCHES = 16
SLOT_BITS = 27
LEVELS = (2, 8, 64)  # occurrences from which a shingle belongs to the next level
HELD_SHINGLES = 1 << 20  # shingles that a task gathers before it sends them on
MARKS = 1 << 24  # bits of the filter that keeps texts nobody asked for out of a join
CELL = 512  # texts with the same shingle that one step of the join compares with as many others
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, SKETCHES), np.uint64) | np.uint64(1)


def occurrences(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each shingle has occurred before in its text."""
    key = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    again = np.flatnonzero(repeated(key))
    again = again[np.argsort(key[again], kind="stable")]
    new = np.concatenate([[True], key[again][1:] != key[again][:-1]]) if len(again) else np.zeros(0, bool)
    place = np.arange(len(again))
    number = place - np.maximum.accumulate(np.where(new, place, 0))
    out = np.zeros(len(hashes), np.uint64)
    out[again] = number
    return out


def labelled(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Shingle hashes in which the second and later occurrences in a text differ from the first."""
    number = occurrences(text, hashes)
    return np.where(number > 0, mix(hashes + number * np.uint64(0xA0761D6478BD642F)), hashes)


def sketches(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A row of sketches for each text that has shingles; ``text`` is sorted."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(starts, len(text)))
    out = np.zeros((len(starts), SKETCHES), np.uint64)
    for i in range(SKETCHES):
        rank = (keys ^ _SEEDS[0, i]) * _SEEDS[1, i]
        first = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        rank[first[sizes > 1]] = np.iinfo(np.uint64).max
        second = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        out[:, i] = mix(keys[np.minimum(first, second)] * np.uint64(3) + keys[np.maximum(first, second)])
    return out


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 32-bit keys as the steps between them, all first bytes before all second ones: the last compress to little."""
    return np.diff(keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    """The keys that ``pack_keys`` was given."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def levels(texts: DataFrame) -> np.ndarray:
    """How common shingles are: two bits for each of 2**SLOT_BITS slots, the highest level of the shingles in it.

    Level 0 holds only shingles that a single text has.  Others can share a slot or a shortened hash and then count as
    more common than they are, which costs time but never a result.
    """
    bound_batches(texts)
    bits = min(SLOT_BITS - 2, max(0, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    parts, width = 1 << bits, 1 << (SLOT_BITS - bits)

    def gather(batches):
        def send(held):
            keys = np.sort(np.concatenate(held) >> np.uint64(32 - bits))
            cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            full = np.flatnonzero(np.diff(cuts))
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(
                [pack_keys(keys[cuts[part]:cuts[part + 1]].astype(np.uint32)) for part in full], pa.binary())], ["part", "keys"])

        held, n = [], 0
        for batch in batches:
            for some in slices(batch.column("text")):
                of, hashes = some.shingles(SHINGLE_WORDS)
                held.append(hashes[occurrences(of, hashes) == 0])
                n += len(held[-1])
                if n > HELD_SHINGLES:
                    yield send(held)
                    held, n = [], 0
        if n:
            yield send(held)

    def mark(batches):
        seen = {}
        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys")):
                seen.setdefault(part, []).append(unpack_keys(keys.as_py()))
        for part, keys in seen.items():
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            out = np.zeros(width, np.uint8)
            for level, least in enumerate(LEVELS, 1):
                out[found[counts >= least] >> np.uint32(32 + bits - SLOT_BITS)] = level
            packed = out[::4] | out[1::4] << 2 | out[2::4] << 4 | out[3::4] << 6
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "levels": pa.array([packed.tobytes()])})

    rows = (texts.select("text").mapInArrow(gather, "part int, keys binary")
            .repartitionById(parts, "part").mapInArrow(mark, "part int, levels binary"))
    out = np.zeros((parts, width // 4), np.uint8)
    for part, packed in rows.toLocalIterator():
        out[part] = np.frombuffer(packed, np.uint8)
    return out.ravel()


def rarest(text: np.ndarray, hashes: np.ndarray, common: np.ndarray, least: float, n: int) -> tuple[np.ndarray, ...]:
    """The shingles by which each of n texts can be found: bounds of each text's share, hashes, and places to the end.

    Shingles are ordered by level and hash.  A similar text has at least the share ``least`` of them, and so one of
    those returned, unless no other text has any of them.  ``text`` is sorted and each shingle of a text is different.
    """
    slot = hashes >> np.uint64(64 - SLOT_BITS)
    level = common[slot >> np.uint64(2)] >> (slot & np.uint64(3)).astype(np.uint8) * np.uint8(2) & np.uint8(3)
    sizes = np.bincount(text, minlength=n)
    needed = np.ceil(least * sizes - 1e-9).astype(np.int64)
    open_ = np.flatnonzero((np.bincount(text[level > 0], minlength=n) >= np.maximum(needed, 1))[text])
    order = open_[np.lexsort((hashes[open_], level[open_], text[open_]))]
    of = text[order]
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    left = sizes[of] - spread(np.zeros(len(starts), np.int64), sizes[of[starts]])
    kept = (left >= needed[of]) & (level[order] > 0)
    return np.searchsorted(of[kept], np.arange(n + 1)), hashes[order[kept]], left[kept]


def rising(places: np.ndarray) -> int:
    """Length of the longest rising subsequence."""
    if np.all(places[1:] > places[:-1]):
        return len(places)
    tails: list[int] = []
    for p in places.tolist():
        at = bisect_left(tails, p)
        tails[at:at + 1] = [p]
    return len(tails)


def alignment(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of shingles that align in order, of all different shingles of two texts; 0 if it is under ``least``.

    At a share of ``least`` or more, so few shingles are unmatched that no matched one can be further from its
    place in the other text than their number: matches outside that band are left out.
    """
    total = len(a) + len(b)
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= total - 2 * needed
    if near.sum() < needed:
        return 0.0
    matched = rising(to[near][np.argsort(at[near])])
    return matched / (total - matched) if matched >= needed else 0.0


def _text_node(text: str):
    return F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("node")


def _ordered(a: str, b: str) -> list:
    """A pair with its smaller node first, as columns a and b."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def candidates(texts: DataFrame, agreeing: int = 5) -> DataFrame:
    """Pairs of texts (a, b) to compare, from the sketches of distinct texts: columns node, sketch.

    In each group that shares a sketch, members are paired with one leader, and with another among those that share
    the next sketch too: the number of pairs grows with the members and not with their square.  Every second sketch
    orders the texts alike, so most members of a large group meet the same few leaders in all sketches.  Pairs that agree
    in fewer than ``agreeing`` sketches are far from similar; the others come with their number of ``agreeing`` sketches.
    """
    held = texts.select("node", F.posexplode("sketch").alias("place", "value"),
                        "sketch").select("node", "place", "value", F.get("sketch", (F.col("place") + 1) % SKETCHES).alias("next"))
    pairs, turn = [], F.struct(F.xxhash64("node", F.col("place") % 2), "node")
    for keys in (["place", "value"], ["place", "value", "next"]):
        groups = held.groupBy(keys).agg(F.min(turn)["node"].alias("a"), F.max(turn)["node"].alias("last")).filter("a <> last").drop("last")
        pairs.append(held.join(groups, keys).filter("a <> node").select(*_ordered("a", "node")))
    pairs = pairs[0].union(pairs[1]).distinct()
    of = lambda side: texts.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    same = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda x: x))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", same.alias("agreeing")).filter(F.col("agreeing") >= agreeing)


def marked(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``source`` whose node is in ``wanted``, and a few others, found without moving ``source``.

    The wanted nodes become bits in a table of at most ``MARKS`` / 64 rows, whatever their number.
    """
    word, bit = F.expr(f"pmod(node, {MARKS}) div 64").alias("word"), "shiftleft(1L, cast(pmod(node, 64) as int))"
    marks = wanted.groupBy(word).agg(F.expr(f"bit_or({bit})").alias("marks"))
    return source.select("*", word).join(F.broadcast(marks), "word").filter(f"marks & {bit} <> 0").drop("word", "marks")


def unsettled(texts: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) that can reach the similarity ``least`` and are not linked yet, directly or through others.

    ``texts`` has node, size, and the rarest shingles and their places to the end; ``roots`` has node and root.  At the
    first shingle that two texts share, both must have as many left as have to match.  The texts with a common shingle
    are dealt to cells, each of which compares a bounded number of them.
    """
    held = (texts.filter(F.size("rare") > 0).join(roots, "node", "left")
            .select("node", "size", F.coalesce("root", "node").alias("root"), F.explode(F.arrays_zip("rare", "left")).alias("s"))
            .select("node", "size", "root", F.col("s.rare").alias("shingle"), F.col("s.left").alias("left")))
    mixed = held.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).filter("low <> high")
    cells = F.ceil(F.col("n") / CELL)
    held = materialize(held.join(mixed.select("shingle", cells.alias("cells")), "shingle").withColumn("own", F.expr("pmod(xxhash64(node), cells)")))
    side = lambda name, own, other: held.select("shingle", F.col("own").alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias(other),
                                                F.struct("node", "size", "root", "left").alias(name))
    needed = F.ceil((F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-6)
    return (side("x", "row", "column").join(side("y", "column", "row").withColumnsRenamed({"shingle": "_s", "row": "_r", "column": "_c"}),
                                            (F.col("shingle") == F.col("_s")) & (F.col("row") == F.col("_r")) & (F.col("column") == F.col("_c"))
                                            & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
                                            & (F.least("x.left", "y.left") >= needed))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def links(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """Pairs of different texts whose aligned shingles reach the similarity ``least``: columns a, b, similarity.

    Not every such pair is returned, but the two texts of every one are linked, directly or through others.

    A text can miss its leader and still be linked to a neighbour of the leader.  Their dissimilarities add up at
    most, so it then has a similarity of 2 * least - 1 or more to the leader: such near misses are compared once more,
    with the neighbours of the leader that are most similar to it and that have the most links.  Whatever is still
    apart is found by rare shingles.
    """
    source = docs.select(_text_node(text), F.col(f"`{text}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(levels(source))

    def sketch():
        common = shared.value

        def run(batch):
            out, size, rare, left = ([None] * batch.num_rows for _ in range(4))
            for texts in slices(batch.column("text")):
                of, hashes = texts.shingles(SHINGLE_WORDS)
                if len(of):
                    number = occurrences(of, hashes)
                    for row, values in zip(np.unique(of), sketches(of, labelled(of, hashes)).view(np.int64)):
                        out[texts.first + row] = values
                    of, hashes = of[number == 0], hashes[number == 0]
                    bounds, first, places = rarest(of, hashes, common, least, len(texts))
                    for row, n in enumerate(np.bincount(of, minlength=len(texts)).tolist()):
                        some = slice(bounds[row], bounds[row + 1])
                        size[texts.first + row], rare[texts.first + row], left[texts.first + row] = n, first[some].view(np.int64), places[some]
            return [out, size, rare, left]
        return run

    sketched = materialize(annotate(source, ["node"], "sketch array<long>, size long, rare array<long>, left array<long>", sketch, ["text"])
                           .filter("sketch is not null").dropDuplicates(["node"]))
    shared.destroy()
    pairs = materialize(candidates(sketched))

    def align():
        def keys(column):
            out = []
            for texts in slices(column):
                of, hashes = texts.shingles(SHINGLE_WORDS)
                first = occurrences(of, hashes) == 0
                out += np.split(hashes[first], np.searchsorted(of[first], np.arange(1, len(texts))))
            return out
        return lambda batch: [[alignment(x, y, 2 * least - 1) for x, y in zip(keys(batch.column("text_a")), keys(batch.column("text_b")))]]

    def compared(some):
        # Both sides read the same shuffle of the wanted texts, and no text is written in between.
        wanted = marked(source, some.select(F.col("a").alias("node")).union(some.select("b"))).dropDuplicates(["node"])
        side = lambda name: wanted.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
        return materialize(annotate(some.select("a", "b").join(side("a"), "a").join(side("b"), "b"), ["a", "b"], "similarity double", align,
                                    ["text_a", "text_b"]).filter("similarity > 0"))

    # Each text first meets the one it agrees with most.  That links nearly all of a group, and of the other pairs only
    # those between texts that are still apart are compared.
    best = F.max_by("b", F.struct("agreeing", "b")).alias("best")
    nearest = materialize(pairs.union(pairs.select("b", "a", "agreeing")).groupBy("a").agg(best).select(*_ordered("a", "best")).distinct())
    first = compared(nearest)
    roots = materialize(components(first.filter(F.col("similarity") >= least).select("a", "b")))
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    apart = pairs.join(nearest, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
    first = first.union(compared(materialize(apart.filter("root_a is null or root_b is null or root_a <> root_b").select("a", "b"))))
    found = first.filter(F.col("similarity") >= least)
    both = found.union(found.select("b", "a", "similarity"))
    degree = both.groupBy("b").agg(F.count("*").alias("degree"))
    hubs = both.join(degree, "b").groupBy(F.col("a").alias("leader")).agg(
        F.array(F.max(F.struct("degree", "b"))["b"], F.max(F.struct("similarity", "b"))["b"]).alias("hubs"))
    missed = first.filter(F.col("similarity") < least)
    missed = missed.select(F.col("a").alias("leader"), F.col("b").alias("other")).union(missed.select("b", "a"))
    again = missed.join(hubs, "leader").select("other", F.explode("hubs").alias("hub")).filter("hub <> other").select(*_ordered("hub", "other")).distinct()
    found = found.union(compared(materialize(again.join(first, ["a", "b"], "left_anti"))).filter(F.col("similarity") >= least))
    rest = materialize(unsettled(sketched, components(found.select("a", "b")), least).join(first, ["a", "b"], "left_anti"))
    return found.union(compared(rest).filter(F.col("similarity") >= least))


def groups(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its key, ``node`` (a hash of its text) and ``group_id``.

    The group is the smallest key among the documents that are linked to this one, directly or through others;
    equal texts are always linked.  A null text or one without words is in a group of its own: its group_id is its key.
    """
    roots = components(links(docs, least, text).select("a", "b"))
    rows = docs.select(F.col(f"`{key}`").alias("key"), _text_node(text),
                       F.coalesce(F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rows.filter("worded").groupBy("root").agg(F.min("key").alias("lowest"))
    return rows.join(lowest, "root", "left").select(
        F.col("key").alias(key), "node", F.when(F.col("worded"), F.col("lowest")).otherwise(F.col("key")).alias("group_id"))


def without_near_duplicates(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of their group, each once, with all their columns."""
    kept = groups(docs, least, key, text).filter(F.col(key).eqNullSafe(F.col("group_id"))).select(
        F.col(key).alias("_kept_key"), F.col("node").alias("_kept_node")).distinct()
    marked = docs.withColumn("_node", _text_node(text))
    return (marked.join(kept, F.col(f"`{key}`").eqNullSafe(F.col("_kept_key")) & (F.col("_node") == F.col("_kept_node")), "left_semi")
            .dropDuplicates([key, "_node"]).drop("_node"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return groups(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "group_id")
