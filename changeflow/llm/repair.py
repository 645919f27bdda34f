"""Repair the structure of conversations with as few and as cheap edits as possible.

A repaired conversation is empty, or one system turn at most and then pairs of
a user's and an assistant's turn. A turn can be kept, get another role or be
deleted, and empty turns can be inserted. Blank turns and turns that were said
before must go; keeping one whose text breaks off costs a little.

The cheapest edits are found by dynamic programming over the turns, for long
conversations in chunks at once. A vector holds what it costs to finish from
each state of the conversation so far. Each chunk starts at its end with the
vector of a finished conversation, as a guess. Where the chunk after it turns
out to need another vector, both are followed back until they differ only by a
constant, which is mostly a few turns; from there on the guess was right. Then
the edits are traced forward, from the state in which the chunk before ends.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.components import save

SPACE = " \t\n\x0b\f\r"
DELETE, CHANGE, INSERT, BROKEN = 3, 2, 2, 1
#: By state (nothing yet, after system, after user, after assistant) the states that a role's initial leads to.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Cost of finishing from each state after the last turn.
FINISH = (0, 4, 2, 0)
ROLES = {"u": "user", "a": "assistant"}
#: One letter for each initial (system, user, assistant, other) and fault (none, breaks off, must go).
LETTERS = "".join(chr(ord("A") + k) for k in range(12))
#: What an edit is called, by its letter in a trace: capitals insert, small letters stand for the turn itself. Equally cheap edits go by name.
EDITS = {"U": "insert", "A": "insert", "u": "rerole", "a": "rerole", "k": "keep", "d": "delete"}


@cache
def _choices(ahead: tuple, letter: str, state: int) -> list[tuple]:
    """Ways to deal with a turn itself: cost to the end, letter, next state."""
    kind, fault = "sua-"[(ord(letter) - 65) % 4], (ord(letter) - 65) // 4
    found = [(DELETE + ahead[state], "d", state)]
    if fault < 2:
        found += [(fault * BROKEN + ahead[to], "k", to) for role, to in NEXT[state].items() if role == kind]
        found += [(CHANGE + fault * BROKEN + ahead[to], role, to) for role, to in NEXT[state].items() if role in ROLES]
    return found


@cache
def _costs(ahead: tuple, letter: str) -> tuple:
    """Costs before a turn from those after it."""
    costs = [min(c for c, _, _ in _choices(ahead, letter, s)) for s in range(4)]
    for _ in range(2):  # two insertions lead from any state to any state worth reaching
        costs = [min([costs[s], *(INSERT + costs[to] for role, to in NEXT[s].items() if role in ROLES)]) for s in range(4)]
    return tuple(costs)


@cache
def _back(ahead: tuple, letter: str) -> tuple:
    costs = _costs(ahead, letter)
    return tuple(c - min(costs) for c in costs)


@cache
def _edit(ahead: tuple, letter: str, state: int) -> tuple[str, int]:
    """The edits up to and with a turn, and the state after it; of equally cheap ones deletion comes first, then insertion, keeping and another role."""
    costs, made = _costs(ahead, letter), ""
    while True:
        best = [(e, to) for cost, e, to in _choices(ahead, letter, state) if cost == costs[state]]
        best += [(role.upper(), to) for role, to in NEXT[state].items() if role in ROLES and INSERT + costs[to] == costs[state]]
        edit, state = min(best, key=lambda b: EDITS[b[0]])
        made += edit
        if edit.islower():
            return made, state


def _before(turns: str, ahead: tuple) -> tuple:
    for letter in reversed(turns):
        ahead = _back(ahead, letter)
    return ahead


def _corrected(turns: str, guess: tuple, ahead: tuple, before: tuple) -> tuple:
    """The vector before a chunk, given that the one for another end is known."""
    for letter in reversed(turns):
        if guess == ahead:
            return before
        guess, ahead = _back(guess, letter), _back(ahead, letter)
    return ahead


def _trace(turns: str, ahead: tuple, state: int) -> tuple[list[str], int]:
    vectors = [ahead]
    for letter in reversed(turns[1:]):
        vectors.append(_back(vectors[-1], letter))
    edits = []
    for letter, after in zip(turns, reversed(vectors), strict=True):
        edit, state = _edit(after, letter, state)
        edits.append(edit)
    return edits, state


def _mapped(run, schema: str):
    """A function for mapInArrow that replaces rows, given as dictionaries, one by one."""
    names = [f.split(" ")[0] for f in schema.split(", ")]

    def batches(found):
        for batch in found:
            rows = [run(r) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], _arrow(schema))
    return batches


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(n, types[t]) for n, t in (f.split(" ") for f in schema.split(", "))])


CHUNK = "conv_id long, chunk long, first long, turns string, ahead array<int>, before array<int>"
EXITS = "conv_id long, chunk long, exits array<int>"
STATES = "conv_id long, chunk long, state int"
EDITED = "conv_id long, chunk long, first long, edits array<string>"


def _guess(row: dict) -> dict:
    return row | {"ahead": FINISH, "before": _before(row["turns"], FINISH)}


def _settle(row: dict) -> dict:
    known = (row["turns"], tuple(row["ahead"]), tuple(row["wanted"]), tuple(row["before"]))
    return row | {"ahead": row["wanted"], "before": _corrected(*known)}


def _exits(row: dict) -> dict:
    return row | {"exits": [_trace(row["turns"], tuple(row["ahead"]), s)[1] for s in range(4)]}


def _states(batches):
    """The state at the start of each chunk; chunks come ordered by conversation."""
    last, state = object(), 0
    for batch in batches:
        states = []
        for conv, exits in zip(batch["conv_id"].to_pylist(), batch["exits"].to_pylist(), strict=True):
            state = state if conv == last else 0
            states.append(state)
            last, state = conv, exits[state]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(states, pa.int32())], ["conv_id", "chunk", "state"])


def _edits(row: dict) -> dict:
    edits, state = _trace(row["turns"], tuple(row["ahead"]), row["state"])
    if row["last"]:
        edits[-1] += ("", "UA", "A", "")[state]
    return row | {"edits": edits}


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["conv_id"].eqNullSafe(right["conv_id"]) & (left["chunk"] == right["chunk"])


def _chunk_edits(chunks: DataFrame) -> DataFrame:
    """The edits of each turn of ``chunks`` (conv_id, chunk, first, turns)."""
    after = Window.partitionBy("conv_id").orderBy("chunk")
    solved = save(chunks.mapInArrow(_mapped(_guess, CHUNK), CHUNK), "repair")
    while True:
        wanted = F.coalesce(F.lead("before").over(after), F.lit([*FINISH]).cast("array<int>"))
        stale = solved.withColumn("wanted", wanted)
        if stale.where("wanted <> ahead").isEmpty():
            break
        solved = save(stale.mapInArrow(_mapped(_settle, CHUNK), CHUNK), "repair")
    states = solved.mapInArrow(_mapped(_exits, EXITS), EXITS).repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(_states, STATES)
    solved = solved.withColumn("last", F.lead("chunk").over(after).isNull())
    return solved.join(states, _same(solved, states)).select(solved["*"], "state").mapInArrow(_mapped(_edits, EDITED), EDITED)


def repair_turns(turns: DataFrame, chunk: int = 4096) -> DataFrame:
    """All edits of ``turns`` (conv_id, turn, role, text), one row each.

    Returns ``conv_id``, ``place`` and ``step`` (their order), ``edit`` (keep,
    rerole, delete or insert), ``turn`` and ``was`` (number and role of the
    turn as given, null if inserted), ``fault`` (the turn's first of blank,
    duplicate and truncated), ``role`` and ``text``. Rows not deleted make up the
    repaired conversation.

    Turns follow their number, nulls first, then role and text. Null roles and
    texts are empty; turns without a conversation id are one conversation.
    Only a role's first letter counts. Other columns play no part.

    Turns are dealt to tasks by ranges of conversation and turn, so a long
    conversation spreads over many; ``chunk`` bounds the turns handled at once.
    """
    shipping.ensure()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("was"), text.alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "was", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "was", "text")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    said = F.unhex(F.md5(F.concat(F.length("was").cast("string"), F.lit(":"), "was", "text")))
    rows = save(rows.select("*", F.monotonically_increasing_id().alias("place"), end.alias("end"), said.alias("said")), "turns")

    marks = rows.select("conv_id", "place", "was", "end", "said")
    again = rows.groupBy("conv_id", "said").agg(F.min("place").alias("original"), F.count("*").alias("n")).where("n > 1")
    marks = marks.join(again, marks["conv_id"].eqNullSafe(again["conv_id"]) & (marks["said"] == again["said"]), "left").select(marks["*"], "original")
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("original"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    kind = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("was", F.lit(1))) * (F.col("was") != "").cast("int"), F.lit(0)), F.lit(4))
    letter = kind + F.when(fault == "truncated", 4).when(fault.isNotNull(), 8).otherwise(0)
    marks = marks.select("conv_id", "place", F.floor(F.col("place") / chunk).alias("chunk"), F.substring(F.lit(LETTERS), letter, F.lit(1)).alias("letter"),
                         F.coalesce(F.left(fault, F.lit(1)), F.lit("-")).alias("fault"))
    held = F.sort_array(F.collect_list(F.struct("place", "letter", "fault")))
    joined = lambda field: F.concat_ws("", F.transform("held", lambda t: t[field]))
    chunks = marks.groupBy("conv_id", "chunk").agg(F.min("place").alias("first"), held.alias("held"))
    chunks = save(chunks.select("conv_id", "chunk", "first", joined("letter").alias("turns"), joined("fault").alias("faults")), "chunks")

    edits = _chunk_edits(chunks.drop("faults"))
    edits = edits.join(chunks, _same(edits, chunks)).select(edits["*"], "faults")
    rows = rows.withColumn("chunk", F.floor(F.col("place") / chunk))
    rows = rows.join(edits, _same(rows, edits)).select(rows["*"], "edits", "faults", (F.col("place") - F.col("first") + 1).cast("int").alias("at"))
    names = F.create_map(*(F.lit(x) for pair in EDITS.items() for x in pair))
    faults = F.create_map(*(F.lit(x) for f in ("blank", "duplicate", "truncated") for x in (f[0], f)))
    rows = rows.select("*", F.substring("faults", F.col("at"), F.lit(1)).alias("code"), F.posexplode(F.split(F.element_at("edits", F.col("at")), "")).alias("step", "made"))
    rows = rows.withColumn("edit", names[F.col("made")])
    own = lambda c: F.when(F.col("edit") != "insert", c)
    role = F.when(F.lower("made") == "u", "user").when(F.lower("made") == "a", "assistant").otherwise(F.col("was"))
    return rows.select("conv_id", "place", "step", "edit", own(F.col("turn")).alias("turn"), own(F.col("was")).alias("was"), own(faults[F.col("code")]).alias("fault"),
                       role.alias("role"), F.coalesce(own(F.col("text")), F.lit("")).alias("text"))


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What is reported of one conversation, gathered edit by edit."""

    def __init__(self, conv):
        self.conv, self.faults, self.cost, self.illegal = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.turns, self.least, self.last, self.initial, self.audit, self.text = 0, None, None, None, [], None

    def add(self, edit, turn, was, fault, role, text):
        self.audit.append(edit[0].upper())
        self.cost += {"insert": INSERT, "rerole": CHANGE, "delete": DELETE, "keep": 0}[edit] + BROKEN * (fault == "truncated" and edit != "delete")
        if edit != "insert":
            if fault:
                self.faults[fault] += 1
            if self.initial is not None:
                self.illegal += self.initial + was[:1] not in ("su", "ua", "au")
            self.initial = was[:1]
            if turn is not None and turn != self.last:  # turns come in order
                self.turns, self.last = self.turns + 1, turn
                self.least = turn if self.least is None else self.least
        if edit != "delete":
            if self.text is None:
                self.text = hashlib.sha256()
            else:
                self.text.update(b"\n")
            self.text.update(f"{role}:{text}".encode())

    def row(self) -> dict:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": (self.text or hashlib.sha256()).hexdigest()}


def _summaries(batches):
    held, done = None, []
    for batch in batches:
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is None or held.conv != conv:
                done += [held.row()] if held else []
                held = _Summary(conv)
            held.add(*edit)
        yield pa.RecordBatch.from_pylist(done, _arrow(REPORT))
        done = []
    yield pa.RecordBatch.from_pylist([held.row()] if held else [], _arrow(REPORT))


def repair_report(turns: DataFrame, conversations: DataFrame, chunk: int = 4096) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each ``conv_id`` of ``conversations``.

    ``gaps`` counts the numbers missing between the least and the greatest
    turn, ``illegal`` the neighbours whose roles do not follow each other,
    ``audit`` has the first letter of each edit. The digest covers
    ``role:text`` of the repaired turns, one a line. Conversations without
    turns are in order. A digest must see its conversation in order, so one task
    reads it whole, holding one batch and a letter for each edit.
    """
    edits = repair_turns(turns, chunk).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    found = edits.select("conv_id", "edit", "turn", "was", "fault", "role", "text").mapInArrow(_summaries, REPORT)
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    empty = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, every["conv_id"].eqNullSafe(found["conv_id"]), "left").select(every["conv_id"], *(F.coalesce(found[c], F.lit(v)).alias(c) for c, v in empty.items()))
