"""Repairs the structure of conversations: an optional system turn, then user and assistant in alternation.

Each turn becomes one mark: its role and whether it is cut off, or that it has to go because it is blank or repeats an
earlier turn.  A conversation's marks are read from the end into an automaton whose nodes are the distinct endings, so
conversations that end alike share them.  For every node and state of the grammar the cheapest repair of the rest is
worked out once; the repairs of a whole conversation are read off by following the choices from its first node.

Edits and their costs: Keep 0, Rerole to user or assistant 3, Delete 4, Insert an empty turn 3, and 3 more for a turn
that stays though it is cut off.  Of equally cheap repairs the one whose initials come first is taken.

Nulls: a null role or text is an empty one, turns without a number come first.  Turns with one number are ordered by role
and text.  Repeated rows count as repeated turns.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sluice.session import materialize

from .tasks import bound_batches

WHITE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ALLOWED = ("su", "u", "a", "u")  # initials that may follow each state
NEXT = (USER, USER, ASSISTANT, USER)  # the state after an inserted or reassigned turn
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
NODES_HELD = 2_000_000
PART = 4096
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class Endings:
    """The automaton: node 0 is the end, every other node a mark and the node after it.

    ``choices`` has for each node and state the cost of the rest, the edit to make and the state after it.
    """

    def __init__(self):
        self.numbers: dict[tuple[str, int], int] = {}
        self.choices = [self._with_inserts([(0, "", START), (math.inf, "", SYSTEM), (math.inf, "", USER), (0, "", ASSISTANT)])]
        self.after = [0]

    def repair(self, marks: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        if len(self.after) > NODES_HELD:
            self.__init__()
        node = 0
        for mark in reversed(marks):
            known = self.numbers.get((mark, node))
            if known is None:
                known = self.numbers[mark, node] = len(self.after)
                self.choices.append(self._with_inserts([self._edit(mark, state, self.choices[node]) for state in range(4)]))
                self.after.append(node)
            node = known
        cost, edits, state = self.choices[node][START][0], [], START
        while edit := self.choices[node][state][1]:
            edits.append(edit)
            state = self.choices[node][state][2]
            if edit != "I":
                node = self.after[node]
        return cost, "".join(edits)

    @staticmethod
    def _edit(mark: str, state: int, rest: list) -> tuple[int, str, int]:
        """The best edit of a turn itself."""
        options = [(DELETE + rest[state][0], "D", state)]
        if mark != "x":
            extra = CUT_OFF * mark.isupper()
            options.append((REROLE + extra + rest[NEXT[state]][0], "R", NEXT[state]))
            if mark.lower() in ALLOWED[state]:
                after = AFTER[mark.lower()]
                options.append((extra + rest[after][0], "K", after))
        return min(options)

    @staticmethod
    def _with_inserts(best: list) -> list:
        """Allow inserted turns before each edit; two in a row are the most that can help."""
        for _ in range(2):
            best = [min(mine, (INSERT + best[after][0], "I", after)) for mine, after in zip(best, NEXT)]
        return best


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.md5("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest repair.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id; gaps, the turn numbers missing between the first and the
    last; blank, duplicate and truncated turns, each counted under its first fault; illegal, the neighbours that may not
    follow each other; cost; and audit, the initials of the edits in order.
    """
    shown = F.rtrim("text", F.lit(WHITE))
    marked = _turns(turns).select("conv_id", "turn", "role", "key", (shown == "").alias("blank"), (~F.substring(shown, -1, 1).isin(*".!?")).alias("cut"),
                                  F.substring("role", 1, 1).alias("initial"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "key")
    marked = marked.withColumns({"place": F.row_number().over(order), "before": F.lag("initial").over(order), "last": F.lag("turn").over(order)})
    marked = marked.withColumn("again", F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("place")) > 1)
    letter = F.when(F.col("initial").isin(*AFTER), F.col("initial")).otherwise("o")
    duplicate, cut = ~F.col("blank") & F.col("again"), ~F.col("blank") & ~F.col("again") & F.col("cut")
    marked = marked.withColumn("mark", F.when(F.col("blank") | F.col("again"), "x").when(F.col("cut"), F.upper(letter)).otherwise(letter))
    parts = marked.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if(F.col("turn") > F.coalesce("last", F.col("turn") - 1)).alias("turns"),
        F.count_if("blank").alias("blank"), F.count_if(duplicate).alias("duplicate"), F.count_if(cut).alias("truncated"),
        F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(mark, '') within group (order by place)").alias("marks"))
    found = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in COUNTS[1:]), F.expr("listagg(marks, '') within group (order by part)").alias("marks"))
    found = found.repartitionByRange(F.reverse(F.right("marks", F.lit(32))), "conv_id")  # equal endings meet in one task
    schema = found.drop("marks").schema.add("cost", "long").add("audit", "string")

    def run(batches):
        endings = Endings()
        for batch in batches:
            costs, audits = zip(*map(endings.repair, batch.column("marks").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in schema.names[:-2]), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             schema.names)

    return found.mapInArrow(run, schema)


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after its repair: conv_id, place (from 0), role, text.

    ``plans`` comes from ``plan_repairs`` on the same turns.  The turns of one conversation stand one after another in one
    partition.  They are read as a stream, so a conversation may be larger than memory.
    """
    bound_batches(turns)
    rows = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "key", "text")
    heads = plans.select("conv_id", "audit", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "key", "text")))
    rows = heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "key")
    conv = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            out = []

            def add(role, text):
                nonlocal place
                out.append((key, place, role, text))
                place += 1

            for key, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    audit, at, state, place = edits, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "R":
                        state = NEXT[state]
                        add(ROLE[state], text)
                    elif edit == "K":
                        state = AFTER[role[0]]
                        add(role, text)
                while audit[at:at + 1] == "I":
                    state, at = NEXT[state], at + 1
                    add(ROLE[state], "")
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "place", "role", "text"), row)) for row in out],
                                             pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    return rows.select("conv_id", "audit", "role", "text").mapInArrow(run, f"conv_id {conv}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, as ``repair`` returns them: conv_id, repaired_sha256."""
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches):
        held, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id")
            for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((held, digest.hexdigest()))
                    held, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind.type), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([held], kind.type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {conv}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired turns for every conv_id in ``conversations``.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    plans = materialize(plan_repairs(turns))
    found = plans.join(digests(repair(turns, plans)), "conv_id", "left")
    found = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    return found.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*COUNTS, "cost")), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
