"""Archives read back in whole and by record; the pages are made up for the test."""

import hashlib


from kestrel.llm import warc
from kestrel.session import work_dir

SCHEMA = "page_id long, url string, html string, digest string, size string"


def test_round_trip_and_lookup(spark):
    big, small = "é" * 80, "x" * 99
    html = {1: big, 2: small, 3: big, 4: small, 5: None, 6: "", 7: "a\r\n\r\nWARC/1.1\r\n\r\nb" * 9, 8: "z" * 300_000}
    html |= {i: f"<p>page {i}</p>" * 20 for i in range(10, 60)}
    rows = [(i, f"http://a.b/{i}?q=é \r\nX: y", h, "", "") for i, h in html.items()]
    rows += [(None, None, big, None, None), (1, "again", big, "", "")]
    folder = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, "2026-01-01T00:00:00Z")
    out = warc.read_archives(spark, folder).collect()
    assert len(out) == len(rows)
    for r in out:
        want = (html[int(r.id)] if r.id else big) or ""
        assert r.payload_digest == hashlib.sha256(want.encode()).hexdigest()
        assert r.payload_bytes == len(want.encode())
        assert (r.record_type, r.refers_to) == (("revisit", "1") if r.id in ("3", None) else ("response", None))
        assert r.payload == (None if r.refers_to else want.encode())
    found = warc.fetch_records(spark, folder, spark.createDataFrame([("8",), ("3",), ("no",)], "id string")).collect()
    assert sorted((r.id, r.record_type) for r in found) == [("3", "revisit"), ("8", "response")]


def test_empty_table(spark):
    folder = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder, "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0
