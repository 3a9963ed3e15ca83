"""Byte-level BPE for texts with very long words: merges come from a queue of ranks.

A word's bytes form a linked list.  Each pair of neighbours whose joined bytes are in the vocabulary waits in the bucket
of its rank.  Two levels of bitmaps mark the buckets in use, so the next rank to merge is found with two lookups of a
lowest set bit, and a word of n bytes takes about n steps however long it is.  A pair that has changed since it was
queued no longer has the rank of its bucket and is skipped.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from .tasks import annotate
from .words import spread

# The split pattern of the vocabularies' makers.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP = re.compile(r"(?<=\S) (?=\S)")  # no piece crosses the place before such a space
PART_CHARACTERS = 1 << 20
PIECES_HELD = 300_000


class RankQueue:
    """Buckets of places by rank, and bitmaps of the buckets in use."""

    BITS, MASK = 8, 255

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.used, self.groups = [0] * ((ranks >> self.BITS) + 1), 0

    def push(self, rank: int, places: list[int]) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            group = rank >> self.BITS
            self.used[group] |= 1 << (rank & self.MASK)
            self.groups |= 1 << group
        bucket += places

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use and all its places, in order."""
        group = (self.groups & -self.groups).bit_length() - 1
        used = self.used[group]
        rank = (group << self.BITS) + (used & -used).bit_length() - 1
        self.used[group] = used & (used - 1)
        if not self.used[group]:
            self.groups &= self.groups - 1
        places, self.buckets[rank] = self.buckets[rank], []
        return rank, sorted(places)


class Merger:
    """Token ids of pieces, each as the bytes of 32-bit numbers; the pieces of one call share a linked list and a queue."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.queue = ranks, RankQueue(max(ranks.values()) + 1)
        self.pairs = np.full(1 << 16, -1)
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self.pairs[int.from_bytes(piece)] = rank

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        whole = [self.ranks.get(piece) for piece in pieces]
        split = self._merge([piece for piece, rank in zip(pieces, whole) if rank is None])
        return [next(split) if rank is None else array("i", (rank,)).tobytes() for rank in whole]

    def _merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Every piece is followed by one more place, which has nothing after it."""
        rank_of, queue, push = self.ranks.get, self.queue, self.queue.push
        data = b"".join(piece + b"\0" for piece in pieces)
        gaps = np.cumsum([len(piece) + 1 for piece in pieces], dtype=np.int64) - 1
        places, values = np.arange(len(data)), np.frombuffer(data, np.uint8).astype(np.int64)
        following, before, waiting = places + 1, places - 1, np.append(self.pairs[values[:-1] << 8 | values[1:]], -1)[:len(data)]
        following[gaps], before[gaps[:-1] + 1], waiting[gaps], waiting[gaps - 1] = 0, -1, -1, -1
        order = np.argsort(waiting, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(waiting[order])) + 1):
            if len(group) and waiting[group[0]] >= 0:
                push(int(waiting[group[0]]), group.tolist())
        following, before, waiting, gaps = following.tolist(), before.tolist(), waiting.tolist(), gaps.tolist()
        while queue.groups:
            rank, places = queue.pop()
            wait_until = 0
            for left in places:
                if waiting[left] != rank:
                    continue
                if left < wait_until:
                    push(rank, [left])
                    continue
                right = following[left]
                end = following[right]
                following[left], before[end], waiting[right] = end, left, -1
                new = waiting[left] = rank_of(data[left:following[end]], -1) if following[end] else -1
                if new >= 0:
                    push(new, [left])
                previous = before[left]
                if previous >= 0:
                    other = waiting[previous] = rank_of(data[previous:end], -1)
                    if other >= 0:
                        push(other, [previous])
                        new = min(new, other) if new >= 0 else other
                if 0 <= new < rank:  # the rest of this piece has to wait for the lower rank
                    wait_until = gaps[bisect_left(gaps, left)]
        place = 0
        for gap in gaps:
            ids = []
            while place < gap:
                ids.append(self.ranks[data[place:following[place]]])
                place = following[place]
            place += 1
            yield array("i", ids).tobytes()


class PieceTable:
    """Ids of the pieces met so far; starts anew when it holds ``PIECES_HELD``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger, self.held = Merger(ranks), {}

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        if len(self.held) > PIECES_HELD:
            self.held.clear()
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.held]
        self.held.update(zip(new, self.merger.encode([piece.encode() for piece in new])))
        found = [self.held[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, at = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        return np.frombuffer(b"".join(found), np.int32)[spread(starts[at], sizes[at])], sizes[at]

    def encode_texts(self, texts: Iterable[str], split: regex.Pattern) -> pa.ListArray:
        """Ids of each text; about ``PART_CHARACTERS`` are worked on at a time."""
        ids, ends, pieces, upto, held = [np.zeros(0, np.int32)], [0], [], [], 0

        def flush():
            made, sizes = self.encode(pieces)
            ends.extend(sum(map(len, ids)) + np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)[np.array(upto, np.int64)])
            ids.append(made)

        for text in texts:
            for part in parts(text):
                if held > PART_CHARACTERS:
                    flush()
                    pieces, upto, held = [], [], 0
                pieces += split.findall(part)
                held += len(part)
            upto.append(len(pieces))
        flush()
        return pa.ListArray.from_arrays(np.array(ends, np.int32), np.concatenate(ids))


def parts(text: str, size: int = PART_CHARACTERS):
    """Consecutive parts of a text, each of about ``size`` characters, cut where no piece is."""
    at = 0
    while len(text) - at > size and (gap := GAP.search(text, at + size)):
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


@lru_cache(maxsize=1)
def _table_of(vocabulary: Broadcast) -> PieceTable:
    """The table of a worker process, which its later tasks go on with."""
    return PieceTable(vocabulary.value)


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text", pattern: str = PIECES) -> DataFrame:
    """The columns ``keep`` and ``ids``: the token ids of each whole text, without special tokens.

    A null text is an empty one and has no ids; repeated rows stay.  ``ranks`` has to hold every single byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        table, split = _table_of(shared), regex.compile(pattern)

        def run(batch):
            return [table.encode_texts((value.as_py() or "" for value in batch.column(text)), split)]
        return run

    return annotate(docs, keep, "ids array<int>", start, [text])


def decode(tokens: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``: the bytes that the token ids stand for; null ids give none."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def start():
        by_rank = sorted((rank, piece) for piece, rank in shared.value.items())
        pieces = np.frombuffer(b"".join(piece for _, piece in by_rank), np.uint8)
        sizes = np.zeros(by_rank[-1][0] + 1, np.int64)
        sizes[[rank for rank, _ in by_rank]] = [len(piece) for _, piece in by_rank]
        starts = np.cumsum(sizes) - sizes

        def run(batch):
            given = (value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32) for value in batch.column(ids))
            return [[pieces[spread(starts[at], sizes[at])].tobytes() for at in given]]
        return run

    return annotate(tokens, keep, "decoded binary", start, [ids])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """Bytes and rank of each token, from a folder that defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return digests of the ids and of the bytes that come back."""
    ranks = read_ranks()
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks, ["doc_id"])
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    decoded = decode(counted, ranks, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
