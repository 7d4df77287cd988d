"""Quoted messages, lasting changes of volume and communities against plain Python."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from mailspark.operators import communities, volume_changes
from mailspark.plans import queries as Q
from mailspark.plans import tables
from tests import brute
from tests.test_analytics import _sender

MARK = "-----Original Message-----"


def _runs(text):
    words = brute.tokenize(text)
    return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}


def _sources(messages):
    """path: (source, containment) by comparing every quote with every message."""
    own, quoted = {}, {}
    for path, _, body in messages:
        lines = body.split("\n")
        at = next((i for i, line in enumerate(lines) if MARK in line), None)
        own[path] = _runs("\n".join(lines[:at]))
        if at is not None:
            quoted[path] = _runs("\n".join(lines[at + 1 :]))
    out = {}
    for path, message_id, _ in messages:
        if quoted.get(path):
            others = [(-len(quoted[path] & own[p]) / len(quoted[path]), p) for p, m, _ in messages if p != path and (m is None or m != message_id)]
            score, source = min(others, key=lambda o: (o[0], o[1].encode()))
            if score <= -0.5:
                out[path] = source, -score
    return out


def _changes(counts, min_score):
    """All splits of a list of daily counts, by trying every day."""
    n, best = len(counts), None
    for x in range(1, n):
        a, b = sum(counts[:x]), sum(counts[x:])
        score = round(sum(k * math.log(k / t) for k, t in ((a, x), (b, n - x)) if k) - ((a + b) * math.log((a + b) / n) if a + b else 0), 6)
        if best is None or score > best[0]:
            best = score, x, a / x, b / (n - x)
    if best is None or best[0] < min_score:
        return []
    x = best[1]
    return _changes(counts[:x], min_score) + [(x, best[2], best[3], best[0])] + [(x + c[0], *c[1:]) for c in _changes(counts[x:], min_score)]


def test_changes_of_volume(spark, odd_dir):
    first, last = date(2000, 6, 1), date(2001, 12, 31)
    days = (last - first).days + 1
    mail = [r.asDict() for name in ("mail_files", "discussion_files") for r in tables.dated_emails(spark, odd_dir, name=name).select("path", "message_id", "from_addr", "sent_at").collect()]
    kept = {}
    for m in sorted(mail, key=lambda m: m["path"].encode()):
        kept.setdefault(m["message_id"] if m["message_id"] is not None else (m["path"],), m)
    counts = defaultdict(lambda: [0] * days)
    for m in kept.values():
        if _sender(m) and m["sent_at"] and 0 <= (m["sent_at"].date() - first).days < days:
            counts[_sender(m)][(m["sent_at"].date() - first).days] += 1
    want = {(s, first + timedelta(c[0])): c[1:] for s, n in counts.items() for c in _changes(n, 4)}
    got = {(r.sender, r.day): tuple(r)[2:] for r in Q.sender_volume_changes(spark, odd_dir, str(first), str(last), 4).collect()}
    assert got.keys() == want.keys() and want and all(got[k] == pytest.approx(want[k], abs=2e-6) for k in want)


def test_a_sender_who_starts_and_stops(spark):
    start = datetime(2001, 1, 1, 12)
    rows = [(f"p{d}-{i}", None, "A@x.example", start + timedelta(d)) for d in range(10, 20) for i in range(5)] + [("q", None, "b@x.example", start), ("r", None, None, start), ("s", None, "a@x.example", None)]
    mail = spark.createDataFrame(rows, "path string, message_id string, from_addr string, sent_at timestamp")
    got = sorted(tuple(r)[:4] for r in volume_changes.sender_volume_changes(mail, "2001-01-01", "2001-01-30").collect())
    assert got == [("a@x.example", date(2001, 1, 11), 0.0, 2.5), ("a@x.example", date(2001, 1, 21), 5.0, 0.0)]


def _modularity(weights, group):
    total, inside, degree = sum(weights.values()), Counter(), Counter()
    for (a, b), w in weights.items():
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)


def _louvain(weights):
    """Groups of nodes: one node moves at a time, then groups become nodes."""
    group, ties, own = {n: n for pair in weights for n in pair}, defaultdict(Counter), Counter()
    for (a, b), w in weights.items():
        ties[a][b] += w
        ties[b][a] += w
    total = 2 * sum(weights.values())
    while True:
        degree = {n: sum(t.values()) + own[n] for n, t in ties.items()}
        place, held, moved, any_moved = {n: n for n in ties}, Counter(degree), True, False
        while moved:
            moved = False
            for n in sorted(ties):
                near = Counter({place[n]: 0})
                for m, w in ties[n].items():
                    near[place[m]] += w
                held[place[n]] -= degree[n]
                best = max(near, key=lambda g: (near[g] - degree[n] * held[g] / total, g == place[n], g))
                if best != place[n]:
                    place[n], moved, any_moved = best, True, True
                held[best] += degree[n]
        if not any_moved:
            return group
        group = {n: place[g] for n, g in group.items()}
        merged, inner = defaultdict(Counter), Counter()
        for n, t in ties.items():
            inner[place[n]] += own[n]
            merged[place[n]]
            for m, w in t.items():
                if place[n] == place[m]:
                    inner[place[n]] += w
                else:
                    merged[place[n]][place[m]] += w
        ties, own = merged, inner


def test_communities(spark, odd_dir):
    rows = [tuple(r) for r in Q.recipient_edges(spark, odd_dir).collect()]
    # Made up: cliques in a ring, one who only writes to themselves, and a pair apart.
    rows += [(f"c{k}-{i}", f"c{k}-{j}", 2) for k in range(12) for i in range(5) for j in range(i)] + [(f"c{k}-0", f"c{(k + 1) % 12}-1", 1) for k in range(12)]
    rows += [("alone", "alone", 9), ("p", "q", 1)]
    edges = spark.createDataFrame(rows, "sender string, recipient string, messages long")
    got = {r.address: (r.community, r["size"]) for r in communities.communities(edges).collect()}
    assert set(got) == {a for r in rows for a in r[:2]} and got["alone"] == ("alone", 1) and got["p"] == got["q"] == ("p", 2)
    sizes = Counter(c for c, _ in got.values())
    assert all(size == sizes[c] and c == min(a for a in got if got[a][0] == c) for c, size in set(got.values()))
    weights = Counter()
    for a, b, n in rows:
        if a != b:
            weights[min(a, b), max(a, b)] += n
    assert _modularity(weights, {a: c for a, (c, _) in got.items()}) >= 0.9 * _modularity(weights, _louvain(weights))
    assert got == {r.address: (r.community, r["size"]) for r in communities.communities(edges.repartition(7)).collect()}


def test_importance_sends_no_scores_through_the_driver(spark, monkeypatch):
    from mailspark.operators import graph

    written, plans = graph.fs.written, []

    def noted(df, name):
        if name == "scores":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(graph.fs, "written", noted)
    links = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("b", "c", 1)], "sender string, recipient string, messages long")
    assert abs(sum(r.importance for r in graph.importance(links).collect()) - 1) < 1e-9
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
