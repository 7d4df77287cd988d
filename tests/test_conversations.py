"""Conversation trees, phrases and file-level queries against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.operators import text, threads
from mailspark.plans import queries as Q
from mailspark.plans import tables
from tests import brute
from tests.test_analytics import _ingested, _recipients, _sender

MAIL = "path string, message_id string, subject string, from_addr string, to_addr string, cc string, bcc string, sent_at timestamp"


def _thread(subject):
    key = re.sub(r"^(?:(?:re|fw|fwd):\s*)+", "", (subject or "").lower())
    return " ".join(key.split()) or None


def _trees(messages):
    """path: (parent, root, depth, size) by looking at every earlier message."""
    kept = {}
    for m in sorted(messages, key=lambda m: m["path"].encode()):
        kept.setdefault(m["message_id"] if m["message_id"] is not None else (m["path"],), m)
    groups, parent = defaultdict(list), {}
    for m in kept.values():
        parent[m["path"]] = None
        if _sender(m) and m["sent_at"] and _thread(m["subject"]):
            groups[_thread(m["subject"])].append(m)
    for group in groups.values():
        for m in group:
            asked = [o for o in group if o["sent_at"] < m["sent_at"] and _sender(o) in _recipients(m) and _sender(m) in _recipients(o)]
            if asked:
                latest = max(o["sent_at"] for o in asked)
                parent[m["path"]] = min((o["path"] for o in asked if o["sent_at"] == latest), key=str.encode)
    place = {}
    for path in parent:
        root, depth = path, 0
        while parent[root] is not None:
            root, depth = parent[root], depth + 1
        place[path] = root, depth
    sizes = Counter(root for root, _ in place.values())
    return {p: (parent[p], root, depth, sizes[root]) for p, (root, depth) in place.items()}


def test_trees_of_made_up_mail(spark):
    # Two people answer each other for long; others reply late, at one instant, to themselves, or under no subject.
    rows = [(f"p{i:03}", f"m{i}", "Re: " * (i % 3) + "Plan", "ab"[i % 2] + "@x.example", "ba"[i % 2] + "@X.example", None, None, datetime(2001, 1, 1, i // 60, i % 60)) for i in range(90)]
    rows += [
        ("q1", "m5", "Plan", "b@x.example", "a@x.example", None, None, datetime(2000, 1, 1)),
        ("q2", None, "FW: plan ", "c@x.example", "a@x.example, b@x.example", "c@x.example", None, datetime(2001, 1, 2)),
        ("q3", None, "Plan", "a@x.example", "c@x.example", None, "b@x.example", datetime(2001, 1, 3)),
        ("q4", None, "Plan", "b@x.example", "c@x.example", None, "a@x.example", datetime(2001, 1, 3)),
        ("q5", None, "plan", "c@x.example", "a@x.example,b@x.example", None, None, datetime(2001, 1, 4)),
        ("q6", None, None, "a@x.example", "b@x.example", None, None, datetime(2001, 1, 5)),
        ("q7", None, "Plan", None, "b@x.example", None, None, datetime(2001, 1, 5)),
        ("q8", None, "Plan", "a@x.example", "b@x.example", None, None, None),
    ]
    mail = spark.createDataFrame(rows, MAIL)
    got = {r.path: tuple(r)[1:] for r in threads.conversation_trees(mail).collect()}
    assert got == _trees([r.asDict() for r in mail.collect()])
    assert max(depth for _, _, depth, _ in got.values()) > 85 and got["q5"][0] == "q3"


def test_trees_of_the_archive(spark, odd_dir):
    mail = tables.dated_emails(spark, odd_dir).unionByName(tables.dated_emails(spark, odd_dir, name="discussion_files"))
    got = {r.path: tuple(r)[1:] for r in Q.conversation_trees(spark, odd_dir).collect()}
    assert got == _trees([r.asDict() for r in mail.collect()])


@pytest.mark.parametrize("size", [50, 7])
def test_vocabulary_phrases(spark, odd_dir, size):
    docs = [brute.tokenize(e["body"]) for e in _ingested(odd_dir) if e["parse_ok"]]
    stop = {w.lower() for w in ENGLISH_STOP_WORDS}
    pairs = Counter((a, b) for d in docs for a, b in zip(d, d[1:]) if a not in stop and b not in stop)
    n, rows, columns = sum(pairs.values()), Counter(), Counter()
    for (a, b), k in pairs.items():
        rows[a] += k
        columns[b] += k
    scored = {}
    for (a, b), k in pairs.items():
        r, c = rows[a], columns[b]
        if k * n > r * c:
            cells = [(k, r * c), (r - k, r * (n - c)), (c - k, (n - r) * c), (n - r - c + k, (n - r) * (n - c))]
            scored[a, b] = 2 * sum(o * math.log(o * n / e) for o, e in cells if o)
    got = text.vocabulary_phrases(Q.tokenize_bodies(spark, odd_dir), size).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(size))
    best = sorted(scored.values(), reverse=True)[:size]
    assert [r.score for r in got] == pytest.approx(best, abs=0.002)
    assert all(r.occurrences == pairs[r.first, r.second] and abs(scored[r.first, r.second] - r.score) < 0.002 for r in got)


def test_file_level_queries(spark, odd_dir):
    rows = duckdb.sql(f"select path, modified, length, content from '{odd_dir}/mail_files.parquet'").fetchall()
    texts = {r[0]: brute.normalize(bytes(r[3]).decode("utf-8", "replace")) for r in brute.current(rows)}
    assert {r.path: r.raw for r in Q.normalize_line_endings_query(spark, odd_dir).collect()} == texts
    blocks = {r.path: (r.header_block, r.body) for r in Q.split_header_body(spark, odd_dir).collect()}
    assert blocks == {p: brute.split_block(t)[:2] for p, t in texts.items()}
    names = {p: Counter(n.lower() for n, _, _ in brute.headers(brute.split_block(t)[0])) for p, t in texts.items()}
    inventory = {r.name: (r.files, r.occurrences, r.repeated) for r in Q.header_name_inventory(spark, odd_dir).collect()}
    assert inventory == {n: (sum(n in c for c in names.values()), sum(c[n] for c in names.values()), sum(c[n] > 1 for c in names.values())) for n in set().union(*names.values())}
    versions = defaultdict(set)
    for path, modified, _, content in rows:
        versions[path].add((modified, bytes(content)))
    assert {r.path: r.versions for r in Q.validate_mail_files(spark, odd_dir).collect()} == {p: len(v) for p, v in versions.items()}


def test_features_and_saved_vocabulary(spark, sf0001):
    stop = {w.lower() for w in ENGLISH_STOP_WORDS}
    counts = Counter(t for e in _ingested(sf0001) if e["parse_ok"] for t in brute.tokenize(e["body"]) if t not in stop)
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:50]
    assert [(r.term, r.term_count) for r in Q.save_topic_model(spark, sf0001).orderBy("term_id").collect()] == top
    ids = {term: i for i, (term, _) in enumerate(top)}
    expected = set()
    for r in brute.current(duckdb.sql(f"select path, modified, length, content from '{sf0001}/holdout_files.parquet'").fetchall()):
        e = brute.parse(r[0], bytes(r[3]))
        if r[2] and not brute.hidden(r[0]) and e["parse_ok"]:
            expected |= {(r[0], ids[t], t, n) for t, n in Counter(brute.tokenize(e["body"])).items() if t in ids}
    assert {tuple(r) for r in Q.fit_text_features(spark, sf0001).select("path", "term_id", "term", "term_count").collect()} == expected
