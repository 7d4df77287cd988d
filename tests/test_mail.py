import duckdb
from pyspark.sql import functions as F

from mailspark.operators import mail
from mailspark.plans import queries as Q
from tests import brute

A = "Message-ID: <1@example.com>\r\n"
Z = "X-FileName: a.nsf\r\n"

# Made-up messages covering the header and body edge cases.
EDGE_CASES = {
    "plain": A + "To: b@example.com\r\nX-cc: \r\n" + Z + "\r\none\r\n\r\ntwo\r\n",
    "folded": A + "Subject: gas\r\n prices\r\n" + Z + "\r\nx",
    "mixed": A + Z + "\r\nnew\nmodels",
    "lf": (A + Z + "\r\nx").replace("\r", ""),
    "xto": A + "X-To: Bo\r\n" + Z + "\r\nx",
    "key": A + "Subject: see X-To: list\r\nX-To: Bo\r\n" + Z + "\r\nx",
    "dup": A + "subject: a\r\nSubject: b\r\n" + Z + "\r\nx",
    "tab": A + "Subject: gas\r\n\tnote: up\r\n" + Z + "\r\nx",
    "xbcc": A + "X-bcc: Cy\r\n" + Z + "\r\nx",
    "nofile": A + "X-Other: y\r\n\r\nx",
    "nobody": A + Z + "\r\n",
    "last": A + "Subject: hi\r\n\r\nx",
    "space": A + "Subject: hi\r\n \r\n" + Z + "\r\nx",
    "junk": "just text",
    "quoted": A + Z + "\r\nTo: c@example.com",
}


def _parse(spark):
    rows = [(f"file:/m/maildir/u/inbox/{k}", v) for k, v in EDGE_CASES.items()]
    df = spark.createDataFrame(rows, "path string, raw string")
    return {r.file_no: r for r in mail.parse_messages(df).collect()}


def test_edge_cases(spark):
    r = _parse(spark)
    assert r["plain"].to_addr == "b@example.com" and r["plain"].x_cc == "" and r["plain"].cc is None
    assert r["plain"].body == "one\n\ntwo"
    assert r["folded"].subject == "gas prices"
    assert r["mixed"].body == "new\nmodels"
    assert r["lf"].body == "x" and r["lf"].parse_ok
    assert r["xto"].to_addr is None and r["xto"].x_to == "Bo"
    assert r["key"].subject == "see X-To: list" and r["key"].x_to == "Bo"
    assert r["dup"].subject == "a"
    assert r["tab"].subject == "gas note: up"
    assert r["xbcc"].x_bcc == "Cy"
    assert r["nofile"].x_filename is None
    assert r["nobody"].body == "" and r["nobody"].parse_ok
    assert r["last"].subject == "hi"
    assert r["space"].subject == "hi"
    assert not r["junk"].parse_ok and r["junk"].message_id is None and r["junk"].body == ""
    assert r["quoted"].to_addr is None and r["quoted"].body == "To: c@example.com"


def test_parse_matches_plain_python(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        rows = duckdb.sql(f"select path, modified, length, content from '{d}/mail_files.parquet'").fetchall()
        expected = {r[0]: brute.parse(r[0], bytes(r[3])) for r in brute.current(rows)}
        got = {r.path: r.asDict() for r in Q.parse_emails(spark, d).collect()}
        assert got.keys() == expected.keys()
        bad = [p for p in expected if got[p] != expected[p]]
        assert not bad, (bad[:3], [(got[p], expected[p]) for p in bad[:1]])


def test_extract_headers_matches_plain_python(spark, odd_dir):
    rows = duckdb.sql(f"select path, modified, length, content from '{odd_dir}/mail_files.parquet'").fetchall()
    expected = set()
    for r in brute.current(rows):
        block, _, _ = brute.split_block(brute.normalize(bytes(r[3]).decode("utf-8", errors="replace")))
        for pos, (n, v, raw) in enumerate(brute.headers(block)):
            expected.add((r[0], pos, n, v, raw))
    got = {tuple(r) for r in Q.extract_headers(spark, odd_dir).collect()}
    assert got == expected


def test_ingest_skips_empty_and_hidden(spark, odd_dir):
    rows = duckdb.sql(f"select path, modified, length, content from '{odd_dir}/mail_files.parquet'").fetchall()
    expected = {r[0] for r in brute.current(rows) if r[2] > 0 and not brute.hidden(r[0])}
    from mailspark.plans import tables

    got = {r.path for r in tables.emails(spark, odd_dir).select("path").collect()}
    assert got == expected


def test_doc_ids_dense_in_path_order(spark, sf001):
    ids = Q.assign_doc_ids(spark, sf001).select("path", "doc_id").collect()
    ordered = sorted(ids, key=lambda r: r.path.encode("utf-8"))
    assert [r.doc_id for r in ordered] == list(range(len(ids)))
    again = mail.assign_doc_ids(Q.project_messages(spark, sf001).repartition(3), partitions=5)
    assert {(r.path, r.doc_id) for r in again.select("path", "doc_id").collect()} == {(r.path, r.doc_id) for r in ids}


def test_parse_plan_has_no_shuffle_or_python(spark, sf001):
    from mailspark.plans import tables

    files = tables.table(spark, sf001, "mail_files").select("path", "content")
    plan = mail.parse_files(files)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_dates(spark):
    from mailspark.functions.dates import parse_mail_date

    cases = [
        ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", "2001-05-14 23:39:00", -420),
        ("1 jan 2001 00:00:00 +0130", "2000-12-31 22:30:00", 90),
        ("  Tue, 3 Feb 2099 01:02:03 +0000  ", "2099-02-03 01:02:03", 0),
        ("Thu, 30 Feb 2001 10:00:00 -0800", None, None),
        ("Thu, 1 Feb 2001 24:00:00 -0800", None, None),
        ("01/02/2001 9:00 AM", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    got = df.select(parse_mail_date(F.col("d")).alias("p")).select(
        F.date_format("p.sent_at", "yyyy-MM-dd HH:mm:ss").alias("t"), "p.utc_offset_minutes"
    ).collect()
    assert [(r.t, r.utc_offset_minutes) for r in got] == [(c[1], c[2]) for c in cases]


def test_current_versions(spark, odd_dir, tmp_dir):
    import datetime

    from mailspark.sources import listing

    t0 = datetime.datetime(2001, 5, 1, 12, 0)
    t1 = datetime.datetime(2001, 5, 2, 12, 0)
    # Made-up listing: a path copied twice with the same time (longer wins),
    # one with the same time and length (greater bytes win), one listed once.
    rows = [
        ("/m/a/inbox/1", t0, 3, b"abc"),
        ("/m/a/inbox/1", t0, 4, b"abcd"),
        ("/m/a/inbox/2", t1, 2, b"ab"),
        ("/m/a/inbox/2", t1, 2, b"ac"),
        ("/m/a/inbox/2", t0, 9, b"zzzzzzzzz"),
        ("/m/a/inbox/3", t0, 1, b"q"),
    ]
    made = spark.createDataFrame(rows, listing.LISTING_SCHEMA)
    odd = spark.read.parquet(f"{odd_dir}/mail_files.parquet")
    odd.repartition(6).write.parquet(f"{tmp_dir}/many-files")
    for df in (made, odd, spark.read.parquet(f"{tmp_dir}/many-files")):
        best, listed = {}, {}
        for r in df.collect():
            version = (r.modified, r.length, bytes(r.content))
            best[r.path] = max(best.get(r.path, version), version)
            listed[r.path] = listed.get(r.path, 0) + 1
        out = listing.current_versions(df, with_listings=True).collect()
        assert len(out) == len(best)
        assert {r.path: ((r.modified, r.length, bytes(r.content)), r.listings) for r in out} == {p: (v, listed[p]) for p, v in best.items()}
    made_out = listing.current_versions(made, with_listings=True).collect()
    by_path = {r.path: (r.length, bytes(r.content), r.listings) for r in made_out}
    assert by_path["/m/a/inbox/1"] == (4, b"abcd", 2)
    assert by_path["/m/a/inbox/2"] == (2, b"ac", 3)
    assert by_path["/m/a/inbox/3"] == (1, b"q", 1)
