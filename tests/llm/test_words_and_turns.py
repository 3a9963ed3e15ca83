"""Spelling variants, BPE by a queue of ranks and conversation repair, against plain versions on small rows."""

import hashlib
import itertools
import os
import random
import re

import pytest

from sluice.llm import conversations, rank_queue, spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("block_words", [1 << 14, 40])
def test_variants_match_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.randint(3, 400) for _ in range(500)} | {"x" * 3000: 5, "x" * 2999 + "y": 50, "𝒳": 3}
    got = spelling.variants(spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, form string")).collect()
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert len(got) == len(words)
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_vocabulary(spark):
    docs = spark.createDataFrame([("Straße STRASSE straße\nÀpfel",), ("straße, strasse; àpfel 7 ok ok ok",), (None,), ("",), ("strasse",)], "text string")
    assert {tuple(r) for r in spelling.vocabulary(docs).collect()} == {("straße", 3), ("strasse", 3)}
    empty = spelling.vocabulary(docs.limit(0))
    assert empty.count() == spelling.variants(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_rank_queue_matches_the_library(spark):
    import tiktoken

    ranks = rank_queue.read_ranks()
    library = tiktoken.Encoding("own", pat_str=rank_queue.PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [None, "", " ", "it's  42€ \n\n– ünï x\x1c y<|endoftext|>", "漢字🙂" * 50, "a" * 20_000, "".join(rng.choices("etaoin", k=30_000)), "word " * 300_000]
    texts += ["".join(rng.choices("ab tion\n 'é漢1ß", k=40)) for _ in range(300)] * 2
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = rank_queue.encode(docs, ranks, ["doc_id"])
    got = rank_queue.decode(encoded, ranks, ["doc_id", "ids"]).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert rank_queue.encode(docs.limit(0), ranks, ["doc_id"]).count() == 0


def test_lower_ranks_go_first():
    """A made-up vocabulary in which a merge makes a pair of a lower rank than its own."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"bc": 400, b"cab": 500, b"ab": 450}
    assert rank_queue.Merger(ranks).encode([b"abcabc", b"bcbc", b"a"]) == [
        b"".join(x.to_bytes(4, "little") for x in ids) for ids in ([300, 300], [400, 400], [97])]


MARKS = [role + fault for role in "suao" for fault in ("", "-")] + ["x"]


def cheapest(marks: tuple) -> tuple[int, str]:
    """Try every edit of every turn, with up to three inserted turns."""
    found = []

    def go(left, cost, edits, roles, inserted):
        if not re.fullmatch("(s?(ua)*u?)?", roles) or cost > 4 * len(marks):
            return
        if not left and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        for role in "ua" if inserted < 3 else "":
            go(left, cost + 3, edits + "I", roles + role, inserted + 1)
        if left:
            cut = 3 * left[0].endswith("-")
            go(left[1:], cost + 4, edits + "D", roles, inserted)
            if left[0] != "x":
                go(left[1:], cost + cut, edits + "K", roles + left[0][0], inserted)
                for role in "ua":
                    go(left[1:], cost + cut + 3, edits + "R", roles + role, inserted)

    go(marks, 0, "", "", 0)
    return min(found)


def test_cheapest_repairs():
    endings = conversations.Endings()
    for marks in itertools.chain.from_iterable(itertools.product(MARKS, repeat=n) for n in range(4)):
        assert endings.repair("".join(m[0].upper() if m.endswith("-") else m for m in marks)) == cheapest(marks), marks


def test_repair_report(spark):
    """Invented turns."""
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye"),
             (2, None, None, None), (2, 5, "system", "Rules. "), (2, 6, "tool", "42."), (2, 7, "assistant", " .\n")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(10_000)]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 3, 7, "DKRK", digest("system:Rules. ", "user:42.", "assistant: .\n")),
        3: (0, 0, 0, 0, 0, 0, "K" * 10_000, digest(*(f"{r}:{t}" for c, _, r, t in turns if c == 3))),
        4: (0, 0, 0, 0, 0, 0, "", digest())}
    assert conversations.repair_report(table.limit(0), ids.limit(0)).count() == 0
