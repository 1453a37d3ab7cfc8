"""Operators that compare rows with each other, against brute force."""

import base64
import datetime as dt
import hashlib
import random

from rentlens.llm import exact_dedup, url_filter, warc

SCHEMA = "doc_id long, text string, keep_id string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies(spark):
    texts = [None, "", "A b", "a B", "É", "é", "a b", "x" * 50_000, "X" * 50_000, "a b "]
    rows = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, texts), capacity=2).collect()}
    assert [rows[i].keep_id for i in range(10)] == [1, 1, 6, 6, 4, 5, 6, 8, 8, 9]
    assert [rows[i].group_size for i in range(10)] == [2, 2, 3, 3, 1, 1, 3, 2, 2, 1]
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows.values())
    assert rows[2].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert exact_dedup.find_copies(table(spark, [])).count() == 0


def test_only_overfull_buckets_split(spark):
    # Ten hashes begin with the bits 001, two with 01 and three with 1.
    keys = [(1 << 61) + (i << 57) for i in range(10)] + [(1 << 62) + i for i in range(2)] + [i - (1 << 63) for i in range(3)]
    buckets = exact_dedup.build_buckets(spark.createDataFrame([(k,) for k in keys], "key long"), capacity=8)
    assert sorted(map(tuple, buckets.collect())) == [(1, 1), (2, 1), (3, 0), (4, 2), (4, 3)]
    directory, depth = exact_dedup.build_directory(buckets)
    assert depth == 4
    assert [r.bucket for r in directory.orderBy("slot").collect()] == [0, 0, 2, 3, 4, 4, 4, 4] + [8] * 8
    # Without an overfull bucket there is one slot for all.
    for rows in ([(5,)], []):
        directory, depth = exact_dedup.build_directory(exact_dedup.build_buckets(spark.createDataFrame(rows, "key long"), capacity=1))
        assert depth == 0 and [tuple(r) for r in directory.collect()] == [(0, 0)]


def test_copies_on_several_pages(spark):
    texts = ["same Text"] * 50 + [f"text {i}" for i in range(40)] + ["text 7"] * 3
    rows = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, texts).repartition(3), capacity=4).collect()}
    last = {t: i for i, t in enumerate(texts)}
    assert {i: (r.keep_id, r.group_size) for i, r in rows.items()} == {i: (last[t], texts.count(t)) for i, t in enumerate(texts)}


def edited(words, places, mark):
    """The words with those at ``places`` replaced by new ones."""
    return [f"{mark}{i}" if i in places else w for i, w in enumerate(words)]


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 200_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_pages(pages.repartition(3), str(tmp_path / "w"))
    rows = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "w"), verify=True).collect()}
    assert len(rows) == 6
    for i, h in enumerate(html):
        row, first = rows[f"<urn:page:{i}>"], max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        payload = (h or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if i == first else ("revisit", f"<urn:page:{first}>"))
        assert row.payload == (payload if i == first else None)
    revisits = warc.read_warc(spark, str(tmp_path / "w"), ["record_id"])
    assert revisits.count() == 6
    assert warc.read_warc(spark, str(tmp_path / "w")).where("record_type = 'revisit'").count() == 3


def test_archives_of_other_writers(spark, tmp_path):
    import gzip
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record % i) for i in range(3)))
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [r.record_id for r in rows] == ["<urn:x:0>", "<urn:x:1>", "<urn:x:2>"] and all(bytes(r.payload) == b"hello" for r in rows)
    # The same archive without compression, with a record longer than one read.
    long = record.replace(b"Length: 5", b"Length: 300000").replace(b"hello", b"h" * 300_000) % 3
    (tmp_path / "a.warc.gz").rename(tmp_path / "packed")
    (tmp_path / "b.warc").write_bytes(record % 0 + long + record % 4)
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_id, len(r.payload)) for r in rows] == [("<urn:x:0>", 5), ("<urn:x:3>", 300_000), ("<urn:x:4>", 5)]
    assert [r.record_id for r in warc.read_warc(spark, str(tmp_path), ["record_id"]).collect()] == [r.record_id for r in rows]


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = dt.date.fromisoformat
    events = spark.createDataFrame([
        ("bad.example", True, day("2023-02-01")), ("bad.example", False, day("2023-03-01")), ("bad.example", True, day("2024-01-01")),
        ("ok.example/ads/", True, day("2023-01-01")), ("sub.bad.example", True, day("2023-02-10")), (None, True, day("2023-01-01"))],
        "pattern string, listed boolean, changed_on date")
    cases = [("http://www.bad.example/x", "2023-01-31", None), ("http://www.bad.example/x", "2023-02-01", "bad.example"),
             ("http://www.bad.example/x", "2023-03-01", None), ("HTTPS://BAD.example:80?q", "2024-05-01", "bad.example"),
             ("http://ok.example/ads/1?x", "2023-05-01", "ok.example/ads"), ("http://ok.example/adsense", "2023-05-01", None),
             ("http://a.sub.bad.example", "2023-02-15", "sub.bad.example"), ("http://notbad.example", "2023-02-15", None),
             (None, "2023-02-15", None), ("no address", "2023-02-15", None), ("http://www.bad.example/x", None, None)]
    captures = spark.createDataFrame([(i, u, d and day(d)) for i, (u, d, _) in enumerate(cases)], "page_id long, url string, fetched_on date")
    found = {r.page_id: r.blocked_by for r in url_filter.filter_captures(captures.union(captures), events).collect()}
    assert [found[i] for i in range(len(cases))] == [c[2] for c in cases]
    assert url_filter.filter_captures(captures, events.limit(0)).where("blocked").count() == 0
    clashing = captures.selectExpr("*", "1 as hit", "'old' as blocked", "2 as entry", "3 as pattern", "4 as _url", "5 as row")
    judged = url_filter.filter_captures(clashing, events)
    assert judged.columns == ["page_id", "url", "fetched_on", "hit", "entry", "pattern", "_url", "row", "blocked", "blocked_by", "blocked_since"]
    assert {r.page_id: r.blocked_by for r in judged.collect()} == found
