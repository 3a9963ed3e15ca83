"""Removal of passages that an earlier document already has.

A window is 13 consecutive words.  Each window is filed under its anchor: the run of six words in it with the
smallest hash, so equal windows have equal anchors.  A fixed-size filter marks the anchors that several texts share.
Only windows with a marked anchor are cut out and sent to the shard of their anchor.  FM-indexes over the pieces of one
or more shards, a bounded number of words at a time, find the smallest document with each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .fm_index import FMIndex
from .tasks import annotate, bound_batches
from .words import Texts, covered, mix, range_hashes, slices, spread

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
FILTER_BITS = 27
ANCHOR_BITS = 34  # of an anchor's hash; the other 30 bits of a key tell texts apart
HELD_PIECES = 1 << 17  # pieces or anchors that a task gathers before it sends them on
SHARDS = 1 << 12  # at least; a task indexes one after another, so its memory doesn't follow the corpus
INDEX_WORDS = 1 << 21  # small shards share an index until it has so many words
LAST = (1 << 63) - 1


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window, the word its anchor starts at, and the anchor's hash."""
    starts, _ = texts.windows(WINDOW_WORDS)
    runs = texts.run_hashes(ANCHOR_WORDS)
    lowest, at = runs[starts], starts.copy()
    for shift in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        other = runs[starts + shift]
        better = other < lowest
        lowest[better], at[better] = other[better], starts[better] + shift
    return starts, at, lowest


def shared_anchors(texts: DataFrame) -> np.ndarray:
    """A filter of 2**FILTER_BITS bits, set where anchors of different texts fall; columns node and text.

    Other anchors can fall on a set bit, which costs time but never a result.  An anchor that only two texts share is
    missed if both have the same 30 bits for it, once in 2**30 cases.
    """
    parts = texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parts = 1 << max(0, int(parts) - 1).bit_length()
    width = (1 << FILTER_BITS) // parts
    low, rest = np.uint64(64 - FILTER_BITS), np.uint64(64 - ANCHOR_BITS)

    def gather(batches):
        def send(held):
            keys = np.unique(np.concatenate(held))
            cuts = np.searchsorted(keys >> low, np.arange(parts + 1) * width)
            sizes = np.diff(cuts)
            full = np.flatnonzero(sizes)
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.ListArray.from_arrays(
                np.append(cuts[full], len(keys)).astype(np.int32), pa.array(keys.view(np.int64)))], ["part", "keys"])

        held, n = [], 0
        for batch in batches:
            nodes = batch.column("node").to_numpy().view(np.uint64)
            for texts in slices(batch.column("text")):
                starts, at, hashes = anchors(texts)
                new = np.concatenate([[True], at[1:] != at[:-1]]) if len(at) else np.zeros(0, bool)
                node = nodes[texts.rows][texts.text_of_word[starts[new]]]
                held.append(hashes[new] >> rest << rest | mix(node ^ hashes[new]) >> np.uint64(ANCHOR_BITS))
                n += len(held[-1])
                if n > 8 * HELD_PIECES:
                    yield send(held)
                    held, n = [], 0
        if n:
            yield send(held)

    def mark(batches):
        seen = {}
        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys")):
                seen.setdefault(part, []).append(keys.values.to_numpy().view(np.uint64))
        for part, keys in seen.items():
            found = np.unique(np.concatenate(keys)) >> rest
            spots = found[1:][found[1:] == found[:-1]] >> (low - rest)
            bits = np.zeros(width, bool)
            bits[spots.astype(np.int64) - part * width] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()])})

    rows = (texts.select("node", "text").mapInArrow(gather, "part int, keys array<long>")
            .repartitionById(parts, "part").mapInArrow(mark, "part int, bits binary"))
    out = np.zeros((parts, max(1, width // 8)), np.uint8)
    for part, bits in rows.collect():  # in one job: an iterator would run the parts one after another
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def pieces(texts: DataFrame, marked: np.ndarray) -> DataFrame:
    """Runs of windows with the same marked anchor, packed and sorted by shard.

    Each piece has its text (node), document, first word and words; a piece of n windows has n + 12 words.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = parts * -(-SHARDS // parts)
    shared = texts.sparkSession.sparkContext.broadcast(marked)
    columns = {"shard": "int", "nodes": "array<long>", "ids": "array<long>", "firsts": "array<int>", "sizes": "array<int>", "words": "array<int>"}

    def cut(batches):
        def send(held):
            shard, node, key, first, size, words = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(shard, kind="stable")
            begins = np.cumsum(size) - size
            words, size = words[spread(begins[order], size[order])], size[order]
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            ends = np.append(cuts, len(order)).astype(np.int32)
            word_ends = np.concatenate([[0], np.cumsum(size)])[ends].astype(np.int32)
            lists = [pa.ListArray.from_arrays(e, pa.array(x)) for e, x in (
                (ends, node[order]), (ends, key[order]), (ends, first[order].astype(np.int32)), (ends, size.astype(np.int32)), (word_ends, words))]
            return pa.RecordBatch.from_arrays([pa.array(shard[order][cuts].astype(np.int32)), *lists], list(columns))

        marks, held, n = shared.value, [], 0
        for batch in batches:
            nodes, keys = batch.column("node").to_numpy(), batch.column("id").to_numpy()
            for texts in slices(batch.column("text")):
                starts, at, hashes = anchors(texts)
                spot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                wanted = np.flatnonzero(marks[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8) & 1)
                if not len(wanted):
                    continue
                new = np.flatnonzero(np.diff(at[wanted], prepend=-1))
                first, size = starts[wanted[new]], np.diff(np.append(new, len(wanted))) + WINDOW_WORDS - 1
                text = texts.text_of_word[first]
                words = (texts.hashes[spread(first, size)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                held.append(((hashes[wanted[new]] % np.uint64(shards)).astype(np.int64), nodes[texts.rows][text], keys[texts.rows][text],
                             first - texts.word_bounds[text], size, words))
                n += len(new)
                if n > HELD_PIECES:
                    yield send(held)
                    held, n = [], 0
        if n:
            yield send(held)

    return (texts.mapInArrow(cut, ", ".join(f"{k} {v}" for k, v in columns.items()))
            .repartitionById(parts, (F.col("shard") % parts).cast("int")).sortWithinPartitions("shard"))


def search(batches):
    """The windows whose words also start in a smaller document, from pieces sorted by shard: node and first words."""
    held, n, last = [], 0, -1
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(shards)]):
            if n >= INDEX_WORDS and shards[start] != last:
                yield from repeats(held)
                held, n = [], 0
            held.append(batch.slice(start, end - start))
            n += len(held[-1].column("words").flatten())
            last = shards[start]
    if held:
        yield from repeats(held)


def repeats(batches: list[pa.RecordBatch]):
    """What ``search`` returns, for the pieces of whole shards."""
    node, key, first, size, words = (np.concatenate([batch.column(name).flatten().to_numpy() for batch in batches])
                                     for name in ("nodes", "ids", "firsts", "sizes", "words"))
    batches.clear()
    bounds = np.concatenate([[0], np.cumsum(size)])
    _, example, kind = np.unique(range_hashes(words.view(np.uint32), bounds), return_index=True, return_inverse=True)
    lowest = np.full(len(example), LAST)
    np.minimum.at(lowest, kind, key)
    # The index holds every different piece once, each followed by a zero.
    length = size[example]
    place = np.cumsum(length + 1) - length - 1
    numbers, symbols = np.unique(words[spread(bounds[example], length)], return_inverse=True)
    sequence = np.zeros(int((length + 1).sum()), np.int64)
    sequence[spread(place, length)] = symbols + 1
    index = FMIndex(sequence, len(numbers) + 1, WINDOW_WORDS)
    owner = lowest[np.repeat(np.arange(len(length)), length + 1)][index.places]
    n_windows = length - WINDOW_WORDS + 1
    start, best = spread(place, n_windows), np.full(int(n_windows.sum()), LAST)
    for part in np.array_split(np.arange(len(start)), len(start) // 200_000 + 1):
        low, high = index.search(sequence[start[part][:, None] + np.arange(WINDOW_WORDS)])
        ranges, which = np.unique(low, return_index=True)
        cuts = np.stack([ranges, high[which]], 1).ravel()
        least = np.minimum.reduceat(np.append(owner, LAST), cuts)[::2]
        best[part] = least[np.searchsorted(ranges, low)]
    # Back to all pieces: their windows are removed where a smaller document has them.
    offset = np.cumsum(n_windows) - n_windows
    count = size - WINDOW_WORDS + 1
    smallest = best[spread(offset[kind], count)]
    gone = np.flatnonzero(smallest < np.repeat(key, count))
    owner, at = np.repeat(node, count)[gone], spread(first, count)[gone]
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], owner[order][1:] != owner[order][:-1]])) if len(order) else np.zeros(0, np.int64)
    for some in np.array_split(np.arange(len(cuts)), len(cuts) // 10_000 + 1):
        if len(some):
            ends = np.append(cuts, len(order))[some[0]:some[-1] + 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[order][ends[:-1]]), pa.ListArray.from_arrays((ends - ends[0]).astype(np.int32), pa.array(at[order][ends[0]:ends[-1]].astype(np.int32)))],
                ["node", "starts"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None, spacing: bool = False) -> DataFrame:
    """Remove each word in a window whose words also start in a document with a smaller key.

    Returns the columns ``keep`` of every document (all but the text unless named) and n_words, n_removed and
    ``kept``: the words that stay, joined by one space or, with ``spacing``, by the white space that follows them in the
    text.  Windows are judged on the input.  A null text has no words; a null key counts as the largest.
    """
    bound_batches(docs)
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    source = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])), F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(LAST)).alias("_id"),
                         F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("_node"))
    names = [F.col("_node").alias("node"), F.col("_id").alias("id"), F.col(f"`{text}`").alias("text")]
    marked = shared_anchors(source.select(*names))
    # Of equal texts only the smallest document is searched: all its windows start there, so copies lose every word.
    first = source.groupBy("_node").agg(F.min("_id").alias("_first"))
    joined = source.join(first, "_node")
    found = pieces(joined.filter("_id = _first").select(*names), marked).mapInArrow(search, "node long, starts array<int>")
    starts = found.groupBy(F.col("node").alias("_node")).agg(F.flatten(F.collect_list("starts")).alias("_starts"))

    def drop():
        def run(batch):
            copy = batch.column("_copy").to_numpy(zero_copy_only=False)
            gone_at = batch.column("_starts")
            n_words, n_removed, kept = [], [], []
            for texts in slices(batch.column(text)):
                lists = gone_at.slice(texts.first, len(texts))
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                at = lists.flatten().to_numpy() + np.repeat(texts.word_bounds[:-1], sizes)
                gone = covered(at, WINDOW_WORDS, len(texts.hashes))
                gone |= (copy[texts.rows] & (texts.n_words >= WINDOW_WORDS))[texts.text_of_word]
                n_words.append(texts.n_words)
                n_removed.append(np.bincount(texts.text_of_word[gone], minlength=len(texts)))
                kept += kept_texts(texts, ~gone, spacing)
            return [np.concatenate(n_words), np.concatenate(n_removed), pa.array(kept, pa.binary()).cast(pa.string())]
        return run

    final = joined.join(starts, "_node", "left").withColumn("_copy", F.col("_id") > F.col("_first"))
    return annotate(final, keep, "n_words long, n_removed long, kept string", drop, ["_copy", "_starts", text])


def kept_texts(texts: Texts, stays: np.ndarray, spacing: bool = False) -> list[bytes]:
    """The words that stay in each text, joined by one space or by the white space that follows them there."""
    starts, ends = texts.spans
    ends = np.minimum(np.append(starts[1:], len(texts.data)), texts.bounds[1:][texts.text_of_word]) if spacing else ends + 1
    starts, ends = starts[stays], ends[stays]
    data = texts.data[spread(starts, ends - starts)]
    sizes = np.cumsum(ends - starts)
    if not spacing:
        data[sizes - 1] = 32
    cuts = np.concatenate([[0], sizes])[np.searchsorted(starts, texts.bounds)]
    data = data.tobytes()
    return [data[a:b].rstrip() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once the passages of smaller documents are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs, keep=["doc_id"]).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
