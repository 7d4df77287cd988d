import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
from pyspark.sql import functions as F

from mailspark.operators import analytics, duplicates, graph, threads
from mailspark.plans import queries as Q
from tests import brute


def _ingested(d):
    rows = duckdb.sql(f"select path, modified, length, content from '{d}/mail_files.parquet'").fetchall()
    out = []
    for r in brute.current(rows):
        if r[2] == 0 or brute.hidden(r[0]):
            continue
        p = brute.parse(r[0], bytes(r[3]))
        p["modified"], p["length"], p["content"] = r[1], r[2], bytes(r[3])
        out.append(p)
    return out


def _addr_list(v):
    return [a.strip().lower() for a in (v or "").split(",") if a.strip()]


def _recipients(e):
    return set(_addr_list(e["to_addr"]) + _addr_list(e["cc"]) + _addr_list(e["bcc"]))


def _sender(e):
    s = (e["from_addr"] or "").strip().lower()
    return s or None


def test_recipient_edges_and_components(spark, odd_dir):
    parsed = [e for e in _ingested(odd_dir) if e["parse_ok"]]
    links = defaultdict(set)
    for e in parsed:
        s = _sender(e)
        if s is None:
            continue
        for r in _recipients(e):
            links[(s, r)].add(e["message_id"] if e["message_id"] is not None else e["path"])
    want = {(s, r, len(m)) for (s, r), m in links.items()}
    got = {tuple(r) for r in Q.recipient_edges(spark, odd_dir).collect()}
    assert got == want
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, r in links:
        a, b = find(s), find(r)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    comp = {n: (min(ms, key=lambda x: x.encode()), len(ms)) for ms in members.values() for n in ms}
    got = {r.address: (r.component, r.size) for r in Q.address_components(spark, odd_dir).collect()}
    assert got == comp


def test_components_on_a_long_chain(spark):
    # Made-up chain of 200 nodes plus a separate pair.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(199)][::-1] + [("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(200)) and got["y"] == "x"


def test_near_duplicates_against_all_pairs(spark, sf001):
    parsed = [e for e in _ingested(sf001) if e["parse_ok"]]
    sets = {e["path"]: set(brute.tokenize(e["body"])) for e in parsed}
    sets = {p: s for p, s in sets.items() if len(s) >= 5}
    paths = sorted(sets, key=lambda p: p.encode())
    true = {}
    for i, a in enumerate(paths):
        for b in paths[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                true[(a, b)] = j
    got = {(r.path_a, r.path_b): r.jaccard for r in Q.near_duplicate_messages(spark, sf001).collect()}
    assert all(j >= 0.8 for j in got.values())
    for (a, b), j in got.items():
        assert abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12
    found = sum(1 for k in true if k in got)
    assert found >= 0.95 * len(true)


def test_only_sets_that_can_be_similar_are_compared(spark):
    rng = random.Random(7)
    sets = {i: set(rng.sample([f"w{j}" for j in range(60)], 20)) for i in range(150)}
    sets |= {1000 + i: sets[i] - {min(sets[i])} | {"other"} for i in range(10)}
    rows = spark.createDataFrame([(bytes([i // 256, i % 256]), sorted(s)) for i, s in sets.items()], "set_key binary, s array<string>")
    # With one hash a band, nearly every pair shares one of 30 bands.
    pairs = {tuple(int.from_bytes(k, "big") for k in r) for r in duplicates.candidate_pairs(rows, 0.8, 30, 1).collect()}
    assert {(i, 1000 + i) for i in range(10)} <= pairs
    assert len(pairs) < 100


def test_threads_counts_and_lengths(spark, odd_dir):
    parsed = [e for e in _ingested(odd_dir) if e["parse_ok"]]
    lengths = defaultdict(list)
    for e in parsed:
        lengths[e["folder"]].append(len(e["body"]))
    want = {(f, len(v), sum(1 for x in v if x == 0), min(v), max(v), round(sum(v) / len(v), 9)) for f, v in lengths.items()}
    got = {(r.folder, r.messages, r.empty, r.min_chars, r.max_chars, round(r.mean_chars, 9)) for r in Q.body_length_by_folder(spark, odd_dir).collect()}
    assert got == want
    dist = Counter(len(_recipients(e)) for e in parsed)
    assert {(r.recipients, r.messages) for r in Q.recipient_count_distribution(spark, odd_dir).collect()} == set(dist.items())
    mb = defaultdict(lambda: [0, 0])
    for e in parsed:
        f = e["folder"] or ""
        mb[e["user_name"]][0 if (f == "_sent_mail" or f.startswith("sent")) else 1] += 1
    got = {r.user_name: (r.sent, r.received) for r in Q.sent_received_balance(spark, odd_dir).collect()}
    assert got == {k: tuple(v) for k, v in mb.items()}


def test_dedupe_and_validation(spark, odd_dir):
    parsed = [e for e in _ingested(odd_dir) if e["parse_ok"]]
    by_id = defaultdict(list)
    for e in parsed:
        by_id[e["message_id"]].append(e["path"])
    want = set()
    for mid, ps in by_id.items():
        if mid is None:
            want |= {(p, None, 1) for p in ps}
        else:
            want.add((min(ps, key=lambda p: p.encode()), mid, len(ps)))
    assert {tuple(r) for r in Q.dedupe_by_message_id(spark, odd_dir).collect()} == want
    report = {r.path: r for r in Q.validate_mail_files(spark, odd_dir).collect()}
    rows = duckdb.sql(f"select path, modified, length, content from '{odd_dir}/mail_files.parquet'").fetchall()
    listings = Counter(r[0] for r in rows)
    for r in brute.current(rows):
        got = report[r[0]]
        raw = bytes(r[3])
        assert got.listings == listings[r[0]]
        assert got.skip_reason == ("empty" if r[2] == 0 else "hidden" if brute.hidden(r[0]) else None)
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got.valid_utf8 == valid
        kinds = [k for k, present in (("crlf", b"\r\n" in raw), ("cr", b"\r" in raw.replace(b"\r\n", b"")), ("lf", b"\n" in raw.replace(b"\r\n", b""))) if present]
        assert got.line_endings == ("none" if not kinds else "mixed" if len(kinds) > 1 else kinds[0])
        p = brute.parse(r[0], raw)
        names = {n.lower() for n, _, _ in brute.headers(brute.split_block(brute.normalize(raw.decode("utf-8", "replace")))[0])}
        missing = [n for _, n in brute.FIELDS if n.lower() not in names] if p["parse_ok"] else []
        assert got.parse_ok == p["parse_ok"] and got.missing_headers == missing


def test_changed_since_prior(spark, sf001):
    got = {r.path: (r.status, r.changed_columns) for r in Q.changed_since_prior(spark, sf001).collect()}
    prior = {r["path"]: r for r in duckdb.sql(f"select * from '{sf001}/emails_prior.parquet'").df().to_dict("records")}
    cur = {e["path"]: e for e in _ingested(sf001)}
    cols = ["user_name", "folder", "file_no"] + [c for c, _ in brute.FIELDS] + ["body", "parse_ok"]

    def norm(v):
        return None if v is None or (isinstance(v, float) and v != v) else v

    for p in set(prior) | set(cur):
        if p not in prior:
            assert got[p] == ("new", [])
        elif p not in cur:
            assert got[p] == ("deleted", [])
        else:
            diff = [c for c in cols if norm(cur[p][c]) != norm(prior[p][c])]
            assert got[p] == ("changed" if diff else "same", diff)


def test_dates_days_and_lateness(spark, sf001):
    dated = {r.path: r for r in Q.parse_message_dates(spark, sf001).collect()}
    late = {r.path: r.delay_hours for r in Q.late_arrivals(spark, sf001).collect()}
    ingested = {e["path"]: e for e in _ingested(sf001)}
    for p, r in dated.items():
        mod = ingested[p]["modified"].astimezone(timezone.utc).replace(tzinfo=None)
        if r.sent_at is not None and (mod - r.sent_at) > timedelta(hours=72):
            assert abs(late[p] - (mod - r.sent_at).total_seconds() / 3600) < 1e-9
        else:
            assert p not in late


def test_reply_links_against_plain_search(spark, odd_dir):
    """Every reply takes the latest earlier message that a recipient of it sent to its sender."""
    mail = Q._correspondence(spark, odd_dir).select("path", "message_id", "subject", "from_addr", "to_addr", "cc", "bcc", "sent_at").collect()
    got = {r.path: r for r in Q.thread_reconstruction(spark, odd_dir).collect()}
    first = {}
    for e in mail:
        key = re.sub(r"\s+", " ", re.sub(r"^(?:(?:re|fw|fwd):\s*)+", "", (e.subject or "").lower())).strip(" ")
        if key and e.sent_at:
            msg = e.path if e.message_id is None else e.message_id
            first[msg] = min(first.get(msg, (e.sent_at, e.path, key, e)), (e.sent_at, e.path, key, e), key=lambda m: m[:2])
    people = {}
    for at, path, key, e in first.values():
        to = {a.strip().lower() for part in (e.to_addr, e.cc, e.bcc) for a in (part or "").split(",")} - {""}
        people[path] = (key, at, (e.from_addr or "").strip().lower(), to, bool(re.match(r"(?i)\s*re\s*:", e.subject)))
    assert set(got) == set(people)
    by_thread = {}
    for path, (key, *_) in people.items():
        by_thread.setdefault(key, []).append(path)
    linked = 0
    for path, (key, at, who, to, is_reply) in people.items():
        before = [(people[p][1], p) for p in by_thread[key] if who and people[p][1] < at and people[p][2] in to and who in people[p][3]]
        want = max(before)[1] if before and is_reply else None
        assert got[path].parent_path == want
        linked += want is not None
    assert linked > 20
    # More and fewer partitions cut the order elsewhere.
    again = threads.reply_links(Q._correspondence(spark, odd_dir), partitions=3)
    assert {(r.path, r.parent_path) for r in again.collect()} == {(p, r.parent_path) for p, r in got.items()}


def test_strangers_with_one_subject_and_reply_times(spark):
    """Made-up mail: two pairs of people say hello; one answers twice, one forwards."""
    start = datetime(2001, 3, 1, tzinfo=timezone.utc)
    sent = [("a", "b", "Hello", 0), ("c", "d", "hello", 1), ("B", "a", "Re: Hello", 2), ("d", "c", "RE: hello", 5), ("b", "a", "Re: Re: Hello", 6), ("b", "e", "FW: Hello", 7), ("e", "a", "Re: Hello", 8)]
    rows = [(str(i), None, s, f, t, None, None, start + timedelta(hours=h)) for i, (f, t, s, h) in enumerate(sent)]
    schema = "path string, message_id string, subject string, from_addr string, to_addr string, cc string, bcc string, sent_at timestamp"
    links = threads.reply_links(spark.createDataFrame(rows, schema))
    assert {r.path: r.parent_path for r in links.collect()} == {"0": None, "1": None, "2": "0", "3": "1", "4": "0", "5": None, "6": None}
    assert sorted(map(tuple, threads.reply_times(links).collect())) == [("b", 2, 4.0), ("d", 1, 4.0)]


def test_importance_solves_its_equation(spark, odd_dir):
    edges = [tuple(r) for r in Q.recipient_edges(spark, odd_dir).collect()]
    got = {r.address: r.importance for r in Q.correspondence_rank(spark, odd_dir).collect()}
    sent, n = Counter(), len({a for s, r, _ in edges for a in (s, r)})
    for s, _, m in edges:
        sent[s] += m
    want = {a: 1 / n for s, r, _ in edges for a in (s, r)}
    for _ in range(200):
        idle = sum(v for a, v in want.items() if a not in sent)
        new = dict.fromkeys(want, (0.15 + 0.85 * idle) / n)
        for s, r, m in edges:
            new[r] += 0.85 * want[s] * m / sent[s]
        want = new
    assert got.keys() == want.keys()
    assert all(abs(got[a] - want[a]) <= 1e-3 * want[a] for a in want)


def test_activity_sessions(spark):
    """Made-up mail: gaps of exactly and just over a day, copies, equal times and rows to leave out."""
    start = datetime(2001, 3, 1, 5, tzinfo=timezone.utc)
    day = timedelta(days=1)
    sent = [("A@x.example ", start), ("a@x.example", start + day), ("a@x.example", start + 2 * day + timedelta(seconds=1)), ("b@x.example", start), ("b@x.example", start), (None, start), ("a@x.example", None)]
    rows = [(f"p{i}", f"m{i}", s, t) for i, (s, t) in enumerate(sent)] + [("copy", "m0", "a@x.example", start)]
    table = spark.createDataFrame(rows, "path string, message_id string, from_addr string, sent_at timestamp")
    out = analytics.activity_sessions(table).select("sender", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "messages")
    at = int(start.timestamp())
    assert sorted(map(tuple, out.collect())) == [("a@x.example", at, at + 86400, 2), ("a@x.example", at + 172801, at + 172801, 1), ("b@x.example", at, at, 2)]
