"""Archives: exact round trip, revisits, and lookups by URL."""

from __future__ import annotations

import hashlib

from gradebook.llm.warc import find_captures, read_archive, url_key, write_archive
from gradebook.session import fresh_run_dir

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_and_lookup(spark):
    large = "<p>ü</p>" * 200
    pages = [(i, f"http://h{i % 7}.Example.org/{i}", large if i % 3 == 0 else f"page {i}\r\n\r\n{'x' * (i * 9)}", "old") for i in range(300)]
    pages += [(1000, None, None, None), (1001, "no scheme\nat all", "", None), (None, "http://a.b/", large, None), (5, pages[5][1], pages[5][2], None)]
    archive = write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3), fresh_run_dir(spark, "archive"))
    got = read_archive(archive).collect()
    assert len(got) == len(pages)
    by_id = {r.page_id: r for r in got}
    for page_id, url, html, _ in pages:
        data, r = (html or "").encode(), by_id[page_id]
        revisit = html == large and page_id != 297
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 297) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data
    found = find_captures(archive, ["http://h3.example.org/10", "http://h5.example.org/5", "http://missing.org/"])
    assert sorted(r.page_id for r in found.collect()) == [5, 5, 10]
    assert url_key("http://www.example.org/a?b") == "org,example,www)/a?b"


def test_empty_table(spark):
    archive = write_archive(spark.createDataFrame([], SCHEMA), fresh_run_dir(spark, "archive"))
    assert read_archive(archive).count() == 0
