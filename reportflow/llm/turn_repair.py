"""Repair the structure of conversations with the fewest edits.

A repaired conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Turns may be kept, given another role, deleted, or
inserted with an empty text. Going backward, four costs say what the rest of a conversation
takes from each state: nothing yet, or a last turn by system, user or assistant.

Less their minimum, these costs take few values. So the step over every block of ``BLOCK``
turns is worked out once for all of them and conversations are passed through by lookup.
Only then are blocks opened again, from their right end, to follow the edits; where several
are cheapest, their exact costs on both sides of a turn tell which come first in the alphabet.

A turn is one byte in this search. Texts stay where they lie until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.runtime import materialize, new_workspace

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
BLOCK = 4
# Turns whose bytes travel together.
RUN_BITS = 6

# States, and initials of roles: none of the three, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NONE, SYSTEM): SYSTEM, (NONE, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
# The role that a new or changed turn gets.
NEEDED = (USER, USER, ASSISTANT, USER)
# Faults of a turn; its byte is 4 times the fault plus the initial.
FINE, BLANK, DUPLICATE, CUT_OFF = range(4)
# Turns that must go are alike; the last kind fills blocks up and changes nothing.
KINDS = 10
_KIND = np.array([0, 1, 2, 3, 8, 8, 8, 8, 8, 8, 8, 8, 4, 5, 6, 7], np.uint8)


class RepairTables:
    """Costs of repairing what follows, for every block of turns."""

    def __init__(self):
        end = self._closed([0, 99, 99, 0])
        self.costs, index, self.end = [end], {end: 0}, 0
        steps = []
        for costs in self.costs:  # grows while new costs turn up
            row = []
            for kind in range(KINDS):
                before = self._before(costs, kind)
                least = min(before)
                reduced = tuple(c - least for c in before)
                if reduced not in index:
                    index[reduced] = len(self.costs)
                    self.costs.append(reduced)
                row.append((index[reduced], least))
            steps.append(row)
        self.step = np.array(steps)
        after, added = self.step[..., 0], self.step[..., 1]
        size = 1
        while size < BLOCK:
            # The right half of a block comes first.
            middle = after[:, None, :]
            left = np.arange(after.shape[1])[None, :, None]
            after, added = after[middle, left].reshape(len(after), -1), (added[middle, left] + added[:, None, :]).reshape(len(after), -1)
            size *= 2
        self.after, self.added = after.tolist(), added.tolist()
        self.opened: dict[tuple[int, int, int], tuple[list[str], int]] = {}

    @staticmethod
    def _closed(costs: list[int]) -> tuple[int, ...]:
        """Costs with the choice of inserting turns first."""
        for _ in range(3):
            costs = [min(c, INSERT + costs[NEEDED[s]]) for s, c in enumerate(costs)]
        return tuple(costs)

    @staticmethod
    def _edits(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
        """Edits of a turn by their initials, each with its cost and the state after it."""
        yield "D", DELETE, state
        if kind < 8:
            extra = TRUNCATED * (kind >= 4)
            if (state, kind % 4) in KEPT:
                yield "K", extra, KEPT[state, kind % 4]
            yield "R", REROLE + extra, NEEDED[state]

    def _before(self, costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
        if kind == KINDS - 1:
            return costs
        return self._closed([min(cost + costs[after] for _, cost, after in self._edits(s, kind)) for s in range(4)])

    def _follow(self, block: int, end: int, state: int) -> tuple[list[str], int]:
        """Edits for each turn of a block before costs ``end``, and the state after it."""
        if (block, end, state) in self.opened:
            return self.opened[block, end, state]
        kinds = [block // KINDS**i % KINDS for i in reversed(range(BLOCK))]
        right, sides, found, first = end, [], [], state
        for kind in reversed(kinds):
            left, least = self.step[right, kind].tolist()
            sides.append((kind, [c + least for c in self.costs[left]], self.costs[right]))
            right = left
        for kind, before, after in reversed(sides):
            edits = ""
            while kind < KINDS - 1:
                options = [(name, to) for name, cost, to in self._edits(state, kind) if cost + after[to] == before[state]]
                if INSERT + before[NEEDED[state]] == before[state]:
                    options.append(("I", NEEDED[state]))
                name, to = min(options)
                edits += _written(name, to)
                state = to
                if name != "I":
                    break
            found.append(edits)
        self.opened[block, end, first] = found, state
        return found, state

    def repair(self, symbols: bytes) -> tuple[int, list[str]]:
        """Cost and edits of a conversation, given a byte for each turn.

        The edits are a string for each turn: K (keep), D (delete), U or A (becomes user or
        assistant), with u and a for turns inserted before it, or at the end after it.
        """
        kinds = _KIND[np.frombuffer(symbols, np.uint8)]
        pad = -len(kinds) % BLOCK
        kinds = np.concatenate([np.full(pad, KINDS - 1, np.uint8), kinds]).reshape(-1, BLOCK)
        blocks = (kinds @ KINDS ** np.arange(BLOCK)[::-1]).tolist()
        at, cost, ends = self.end, 0, []
        for block in reversed(blocks):
            ends.append(at)
            cost += self.added[at][block]
            at = self.after[at][block]
        cost += self.costs[at][NONE]
        state, edits = NONE, []
        for block, end in zip(blocks, reversed(ends)):
            found, state = self._follow(block, end, state)
            edits += found
        while state not in (NONE, ASSISTANT):
            state = NEEDED[state]
            edits[-1] += _written("I", state)
        return cost, edits[pad:]


def _written(name: str, to: int) -> str:
    """An edit with the role it gives."""
    role = "ua"[to - USER] if name in "IR" else ""
    return {"I": role, "R": role.upper()}.get(name, name)


class _Worker:
    """The tables, made once in each worker."""

    @cached_property
    def tables(self) -> RepairTables:
        return RepairTables()


_worker = _Worker()


def _symbol(first: Column) -> Column:
    """A turn's byte; ``first`` says whether its role and text are new in the conversation."""
    rest = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    whole = F.right(rest, F.lit(1)).isin(".", "!", "?")
    fault = F.when(rest == "", BLANK).when(~first, DUPLICATE).when(~whole, CUT_OFF).otherwise(FINE)
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    return fault * 4 + F.when(F.col("role") == "", 0).otherwise(initial)


def mark_turns(turns: DataFrame, path: str) -> DataFrame:
    """All turns in order (``row``), each with its byte (``symbol``); written below ``path``."""
    given = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # A long conversation may lie in several partitions; ids of rows ascend over all of them.
    spread = given.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
    ordered = materialize(spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()), f"{path}/turns")
    firsts = ordered.groupBy("conv_id", "role", F.xxhash64("text")).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    marked = ordered.join(firsts, "row", "left").withColumn("symbol", _symbol(F.col("first").isNotNull()).cast("int")).drop("first")
    return materialize(marked, f"{path}/marked")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation: ``conv_id``, ``cost``, ``runs`` and counts.

    ``runs`` lists ``run``, its first ``row`` and the ``edits`` of its turns. Counted are turns
    that are ``blank``, ``duplicate`` or ``truncated``, and ``illegal`` neighbours of roles.
    A conversation's turns meet in one task, as a byte each.
    """
    kind = marked.schema["conv_id"].dataType.simpleString()
    run = F.shiftright("row", RUN_BITS).alias("run")
    runs = marked.groupBy("conv_id", run).agg(F.array_sort(F.collect_list(F.struct("row", "symbol"))).alias("t"))
    letters = F.array_join(F.transform("t", lambda t: F.char(t["symbol"] + 64)), "")
    whole = runs.select("conv_id", F.struct("run", F.col("t")[0]["row"].alias("row"), letters.alias("letters")).alias("r")).groupBy("conv_id").agg(F.array_sort(F.collect_list("r")).alias("runs"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for runs in batch.column("runs"):
                runs = runs.as_py()
                symbols = np.frombuffer("".join(r["letters"] for r in runs).encode(), np.uint8) - 64
                cost, edits = _worker.tables.repair(symbols.tobytes())
                fault, initial = symbols // 4, symbols % 4
                pairs = initial[:-1] * 4 + initial[1:]
                legal = np.isin(pairs, (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
                at = np.cumsum([0, *(len(r["letters"]) for r in runs)]).tolist()
                parts = [{"run": r["run"], "row": r["row"], "edits": edits[a:b]} for r, a, b in zip(runs, at, at[1:])]
                found.append((cost, *((fault == f).sum() for f in (BLANK, DUPLICATE, CUT_OFF)), (~legal).sum(), parts))
            columns = list(zip(*found)) or [()] * 6
            part = pa.list_(pa.struct([("run", pa.int64()), ("row", pa.int64()), ("edits", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], part)],
                ["conv_id", "cost", "blank", "duplicate", "truncated", "illegal", "runs"],
            )

    return whole.mapInArrow(
        repair,
        f"conv_id {kind}, cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, runs array<struct<run: bigint, row: bigint, edits: array<string>>>",
    )


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns after repair, with those deleted: ``conv_id``, ``row``, ``step``, ``edit``, ``role``, ``text``.

    ``row`` and ``step`` give the order; ``edit`` is K, R, D or I.
    """
    runs = plans.select(F.explode("runs").alias("r")).select("r.run", F.col("r.row").alias("start"), "r.edits")
    # Runs of neighbouring conversations can share a number; a turn is in the one it lies in.
    rows = marked.withColumn("run", F.shiftright("row", RUN_BITS)).join(runs, "run").where("row >= start and row < start + size(edits)")
    edits = F.split(F.element_at("edits", (F.col("row") - F.col("start") + 1).cast("int")), "")
    steps = rows.select("conv_id", "row", "role", "text", F.posexplode(edits).alias("step", "e"))
    new = F.col("e").isin("u", "a")
    role = F.when(F.lower("e") == "u", "user").when(F.lower("e") == "a", "assistant").otherwise(F.col("role"))
    edit = F.when(new, "I").when(F.col("e").isin("U", "A"), "R").otherwise(F.col("e"))
    return steps.select("conv_id", "row", "step", edit.alias("edit"), role.alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; returns their turns (``apply_repairs``) and plans (``plan_repairs``).

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by number (NULL first), role and text. A turn without text, or with role
    and text of an earlier one, must go; keeping one that doesn't end a sentence costs extra.
    Roles count by their first letter. NULL roles and texts are empty; an empty role fits
    nowhere. Turns with a NULL ``conv_id`` are one conversation. No turns give no rows.
    """
    path = new_workspace(turns.sparkSession, "repair")
    marked = mark_turns(turns, path)
    plans = materialize(plan_repairs(marked), f"{path}/plans")
    return apply_repairs(marked, plans), plans


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines: ``conv_id``, ``sha256``.

    Texts stream through in order, so that a conversation may be longer than memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or conv != current:
                    if digest is not None:
                        yield closed()
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode("utf-8", "replace"))
        if digest is not None:
            yield closed()

    lines = turns.select("conv_id", "row", "step", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "row", "step").select("conv_id", "line")
    return ordered.mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repairing did to each of ``conversations`` (``conv_id``), also to those without turns.

    Columns: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal``, ``cost``, ``audit`` (the edits' initials in order) and
    ``repaired_sha256``.
    """
    repaired, plans = repair_conversations(turns)
    digests = turn_digests(repaired.where("edit <> 'D'"))
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    edits = F.array_join(F.flatten(F.transform("runs", lambda r: r["edits"])), "")
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    # A struct finds a NULL id equal to itself.
    key = lambda df: df.withColumn("conv_id", F.struct("conv_id"))
    found = key(conversations.select("conv_id").distinct())
    for part in (numbers, plans.select("conv_id", *counts, F.translate(edits, "uaUA", "IIRR").alias("audit")), digests):
        found = found.join(key(part), "conv_id", "left")
    return found.select(
        "conv_id.conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", *counts)), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
