"""Byte-level BPE encoding through a table of distinct words, and decoding through a table of pieces.

Texts are split before each single space that stands between two other characters.  No token crosses such a place, so
a word with its leading space has the same ids wherever it stands: each task encodes a distinct word once and puts the
ids back by position.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .tasks import annotate
from .words import spread

WORDS_HELD = 400_000
WORDS_AT_ONCE = 10_000
BATCH_CHARACTERS = 1 << 19
GAP = re.compile(r"(?<=\S) (?=\S)")
UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")


def split_words(text: str) -> list[str]:
    """The words of a text, all but the first with the space before them."""
    words = GAP.split(text) if UNEVEN.search(text) else text.split(" ")
    return words[:1] + [" " + w for w in words[1:]]


class WordTable:
    """Ids of distinct words; starts anew when it holds ``WORDS_HELD``."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self):
        self.number: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        if len(self.number) > WORDS_HELD:
            self.clear()
        new = list(set(words) - self.number.keys())
        if new:
            found = [e.ids for i in range(0, len(new), WORDS_AT_ONCE)
                     for e in self.tokenizer.encode_batch_fast(new[i:i + WORDS_AT_ONCE], add_special_tokens=False)]
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes = self.starts[at + 1] - self.starts[at]
        return self.ids[spread(self.starts[at], sizes)], sizes


def encode(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``: the token ids of each whole text; a null text is an empty one.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer.  Special tokens are not added, but found in texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        table = WordTable(shared.value)

        def run(batch):
            ids, sizes, words, counts, held = [], [], [], [], 0

            def flush():
                made, each = table.encode(words)
                ids.append(made)
                ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
                sizes.append(np.diff(ends))

            for value in batch.column(text):
                value = value.as_py() or ""
                split = split_words(value)
                words += split
                counts.append(len(split))
                held += len(value)
                if held > BATCH_CHARACTERS:
                    flush()
                    words, counts, held = [], [], 0
            if counts:
                flush()
            return [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32), pa.array(np.concatenate(ids)))]
        return run

    return annotate(docs, keep, "ids array<int>", start, [text])


def piece_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each id.

    Vocabularies write bytes as characters: printable Latin-1 ones as themselves, the others, in order, from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    held = json.loads(tokenizer)
    pieces = {i: bytes(map(byte.__getitem__, piece)) for piece, i in held["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in held["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(tokens: DataFrame, tokenizer: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``: the text of the token ids; bytes that are no UTF-8 become U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(piece_bytes(tokenizer))

    def start():
        pieces = np.frombuffer(b"".join(shared.value), np.uint8)
        ends = np.cumsum([0, *map(len, shared.value)])

        def run(batch):
            out = []
            for value in batch.column(ids):
                at = value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32)
                out.append(pieces[spread(ends[at], ends[at + 1] - ends[at])].tobytes().decode("utf-8", "replace"))
            return [out]
        return run

    return annotate(tokens, keep, "decoded string", start, [ids])


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON, from a folder that defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return digests of the ids and of the text that comes back."""
    tokenizer = read_tokenizer()
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, ["doc_id"])
    decoded = decode(encoded.withColumn("ids_sha256", F.sha2(F.array_join("ids", ","), 256)).withColumn("n_tokens", F.size("ids").cast("long")),
                     tokenizer, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
