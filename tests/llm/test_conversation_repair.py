"""Conversation repair against a search from the end, on made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from mailspark.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(rows: tuple) -> tuple[int, str]:
    """Least cost and edits over (role initial, fault) rows, decided edit by edit from the end."""

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(rows) and last in ("", "a") else []
        steps = [("I", 5, 0, r) for r in "ua"] if inserted < 3 else []
        if i < len(rows):
            role, fault = rows[i]
            steps.append(("D", 2, 1, None))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                steps += [("K", extra, 1, role), ("R", 1 + extra, 1, "u"), ("R", 1 + extra, 1, "a")]
        for edit, cost, used, role in steps:
            if role is None or (last, role) in NEXT:
                rest = best(i + used, last if role is None else NEXT[last, role], 0 if used else inserted + 1)
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def _report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows, seen, faults = [(t, role or "", text or "") for t, role, text in rows], set(), []
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit = _cheapest(tuple((r[1][:1], f) for r, f in zip(rows, faults)))
    last, left, lines = "", iter(rows), []
    for edit in audit:
        role, text = ("assistant" if last == "u" else "user"), ""
        if edit != "I":
            _, own, text = next(left)
            role = own if edit == "K" else role
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role[0]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs(spark, monkeypatch):
    # Small pieces, so that conversations are parsed in several.
    monkeypatch.setattr(repair, "PIECE", 3)
    rng, rows = random.Random(4), []
    for conv in range(300):
        for turn in range(rng.randrange(9)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            # Made-up texts, some of them blank, broken off or repeated.
            rows.append((conv or None, rng.choice([turn, turn, turn, 1, None]), role, rng.choice(["Yes.", "No!", "Well", "", " \n", None, f"Text {turn}?", f"Broken {turn}"]), "x", 1))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, place int")
    ids = spark.createDataFrame([(i or None,) for i in range(301)] * 2, "conv_id long")
    by_id = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_id[conv].append((turn, role, text))
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table, ids).collect()}
    assert got == {i or None: _report(by_id[i or None]) for i in range(301)}


def test_long_and_empty_conversations(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Message {i}.") for i in range(5000)] + [(1, 5000, "user", "More")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    one = repair.repair_report(table, table).first()
    assert (one.cost, one.audit) == (2, "K" * 5000 + "D")
    assert repair.repair_report(table.limit(0), table.limit(0)).count() == 0
    empty = repair.repair_report(table.limit(0), table).collect()
    assert [tuple(r) for r in empty] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
