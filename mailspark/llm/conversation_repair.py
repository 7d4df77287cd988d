"""Conversations repaired to the order of turns that training needs, at the least cost.

A conversation should be empty, or hold an optional system turn and then user
and assistant in turn.  Each message is kept, given another role or deleted,
and missing turns are inserted.  Every edit has a price, and blank or repeated
messages must go.

Repair is weighted parsing over intervals of messages.  The grammar is in
Chomsky normal form with one symbol for every pair of states of the wanted
order: ``p to q`` derives ``p to r`` followed by ``r to q``, or a single edit.
A cell holds, for each symbol, the least cost of an interval and the edits
that give it, with any insertions at its end already closed over.  Cells of
neighbouring intervals combine bottom-up by length.  All derivations of an
interval pass through some state at any cut, so one cut is enough for each.

Of equally cheap repairs, the one whose edits come first in the alphabet wins.
Two of them for one interval are never the beginning of each other, as the
longer would only add insertions, so what follows can't change their order.
That lets parts of a long conversation be parsed in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mailspark.sources import fs

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What it costs to leave a message in that breaks off.
TRUNCATED_COST = 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
START, COMPLETE = 0, (0, 3)
ROLES = {"u": "user", "a": "assistant"}

# Messages that are parsed into one cell before cells are combined across tasks.
PIECE = 1000

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring intervals."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            if (r, q) in right:
                more = right[r, q]
                out[p, q] = min(out.get((p, q), (1 << 62, "")), (cost + more[0], edits + more[1]))
    return out


def _cheapest(edits: list[tuple[int, int, int, str]]) -> Cell:
    out: Cell = {}
    for p, q, cost, edit in edits:
        out[p, q] = min(out.get((p, q), (1 << 62, "")), (cost, edit))
    return out


def _insertions() -> Cell:
    """The cell of no messages: the cheapest insertions from each state to each other."""
    once = _cheapest([(p, p, 0, "") for p in STATES] + [(p, q, COST[INSERT], INSERT) for role in ROLES for p, q in NEXT[role].items()])
    twice = combine(once, once)
    return combine(twice, twice)


INSERTIONS = _insertions()


def _message_cell(sign: str) -> Cell:
    """The cell of one message and the insertions after it.

    ``x`` marks a message that must go; else the sign is the initial of its
    role, ``o`` for others, in upper case if the text breaks off.
    """
    edits = [(p, p, COST[DELETE], DELETE) for p in STATES]
    if sign != "x":
        extra = TRUNCATED_COST if sign.isupper() else 0
        edits += [(p, q, COST[KEEP] + extra, KEEP) for p, q in NEXT.get(sign.lower(), {}).items()]
        edits += [(p, q, COST[REROLE] + extra, REROLE) for role in ROLES for p, q in NEXT[role].items()]
    return combine(_cheapest(edits), INSERTIONS)


MESSAGE_CELLS = {sign: _message_cell(sign) for sign in "xsuaoSUAO"}


def combine_all(cells: list[Cell]) -> Cell:
    """The cell of a whole row of intervals, combined by rising length."""
    while len(cells) > 1:
        cells = [combine(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


def parse(signs: str) -> Cell:
    """The cell of a run of messages."""
    return combine_all([MESSAGE_CELLS[s] for s in signs])


def cheapest_repair(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the best repair of a conversation, given the cell of its messages."""
    whole = combine(INSERTIONS, cell)
    return min(whole[START, q] for q in COMPLETE if (START, q) in whole)


def with_faults(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each message's first fault, or null.

    ``blank`` texts hold only ASCII white space, a ``duplicate`` repeats role
    and text of an earlier message of the conversation, and a ``truncated``
    text doesn't end in a full stop, exclamation or question mark.  Null
    roles and texts are empty.  Messages are in order of ``turn``, nulls
    first, ties by role and text.
    """
    rows = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")) > 1
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    return rows.withColumn("fault", F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))


def _piece_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted messages to one row per conversation and piece: place, cell, and role changes out of order."""
    columns = ["conv_id", "place", "edges", "illegal", "spans", "costs", "edits"]
    held: list[tuple] = []
    conv, signs, initials, place = None, [], [], None
    # Many short conversations share a cell.  The cache is made here, as executors may lack this module.
    cell_of = lru_cache(1000)(parse)

    def done() -> None:
        cell = cell_of("".join(signs))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        held.append((conv, place, [initials[0], initials[-1]], illegal, [4 * p + q for p, q in cell], [c for c, _ in cell.values()], [e for _, e in cell.values()]))

    for batch in batches:
        for conv_id, at, role, sign in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["place"], batch["role"], batch["sign"]):
            if signs and (conv_id != conv or len(signs) == PIECE):
                done()
                signs, initials = [], []
            if not signs:
                conv, place = conv_id, at
            signs.append(sign)
            initials.append(role[:1])
        if len(held) >= PIECE:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if signs:
        done()
    yield pd.DataFrame(held, columns=columns)


def _joined_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted pieces of each conversation to its repair."""
    cells: list[Cell] = []
    conv, illegal, last = None, 0, None

    def done() -> tuple:
        return (conv, illegal, *cheapest_repair(combine_all(cells)))

    for batch in batches:
        out: list[tuple] = []
        conv_ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
        for conv_id, edges, wrong, *cell in zip(conv_ids, batch["edges"], batch["illegal"], batch["spans"], batch["costs"], batch["edits"]):
            if cells and conv_id != conv:
                out.append(done())
                cells, illegal, last = [], 0, None
            conv = conv_id
            illegal += wrong + (last is not None and last + edges[0] not in ("su", "ua", "au"))
            last = edges[1]
            cells.append({(s // 4, s % 4): (int(c), e) for s, c, e in zip(*cell)})
        yield pd.DataFrame(out, columns=["conv_id", "illegal", "cost", "audit"])
    if cells:
        yield pd.DataFrame([done()], columns=["conv_id", "illegal", "cost", "audit"])


def plan_repairs(faulty: DataFrame) -> DataFrame:
    """``conv_id, illegal, cost, audit`` for every conversation of ``with_faults``.

    ``audit`` names the edits in order by their initials, and ``illegal`` counts
    neighbours whose roles don't follow each other.  A long conversation is
    parsed in pieces wherever its messages lie, so no task holds all of it.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    # Of equal messages in one turn, the duplicates come last.
    order = ["conv_id", "turn", "role", "text", F.coalesce(F.col("fault") == "duplicate", F.lit(False))]
    ordered = faulty.withColumn("sign", sign).repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(*order)
    placed = ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "role", "sign")
    pieces = placed.mapInPandas(_piece_rows, "conv_id long, place long, edges array<string>, illegal long, spans array<int>, costs array<long>, edits array<string>")
    joined = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return joined.mapInPandas(_joined_rows, "conv_id long, illegal long, cost long, audit string")


def _repaired_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each conversation's plan and then its messages, to the messages that the plan leaves."""
    columns = ["conv_id", "position", "role", "text"]
    conv, audit, at, position, state = None, "", 0, 0, START
    for batch in batches:
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal position, state
            position, state = position + 1, NEXT[role[:1]][state]
            out.append((conv, position, role, text))

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == INSERT:
                at += 1
                put(ROLES["a" if state == 2 else "u"], "")

        conv_ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
        for conv_id, plan, role, text in zip(conv_ids, batch["audit"], batch["role"], batch["text"]):
            if plan is not None:
                conv, audit, at, position, state = conv_id, plan, 0, 0, START
            else:
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    put(role, text)
                elif edit == REROLE:
                    put(ROLES["a" if state == 2 else "u"], text)
            insert()
        yield pd.DataFrame(out, columns=columns)


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the messages after the edits of ``plan_repairs``.

    ``messages`` are those that were planned for.  Positions count from 1, and
    inserted messages have an empty text.
    """
    rows = messages.select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    first = plans.select("conv_id", F.lit(None).cast("int").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    both = first.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return both.select("conv_id", "audit", "role", "text").mapInPandas(_repaired_rows, "conv_id long, position long, role string, text string")


def _digest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        out: list[tuple] = []
        for conv_id, position, role, text in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["position"], batch["role"], batch["text"]):
            if position == 1:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode() if position == 1 else f"\n{role}:{text}".encode())
        yield pd.DataFrame(out, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"])


def message_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, joined by line ends.

    Messages pass through in order of ``position``, so only a running digest
    is held, however long a conversation is.
    """
    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInPandas(_digest_rows, "conv_id long, sha256 string")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it was repaired.

    One row for every ``conv_id`` of ``conversations``: ``gaps`` (turn numbers
    missing between the least and greatest), the counts of ``blank``,
    ``duplicate`` and ``truncated`` messages, and of ``illegal`` neighbours,
    ``cost`` and ``audit`` of the repair, and ``repaired_sha256``.  One without
    messages has zeros, an empty audit and the digest of nothing.  Messages
    without a ``conv_id`` form one conversation.
    """
    rows = fs.written(with_faults(messages.withColumn("turn", F.col("turn").cast("int"))), "faulty-messages")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    facts = rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts)
    plans = fs.written(plan_repairs(rows), "repairs")
    digests = message_digests(repaired_messages(rows, plans)).withColumnRenamed("sha256", "repaired_sha256")
    parts = conversations.select("conv_id", F.lit(True).alias("asked"))
    for part in (facts, plans, digests):
        parts = parts.unionByName(part, allowMissingColumns=True)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        parts.groupBy("conv_id")
        .agg(F.max("asked").alias("asked"), *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in columns), F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("repaired_sha256"), nothing).alias("repaired_sha256"))
        .where("asked")
        .drop("asked")
    )
