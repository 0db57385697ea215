"""Archives written, read and assembled again, on made-up pages."""

import glob
import gzip
import hashlib
import base64

from recurra.llm import warc
from recurra.llm.warc import assemble_captures, read_archives, write_archives
from recurra.session import new_work_dir

PAGES = [(5, "http://a.example/é?q=1\r\nX: y", "<p>same</p>", 0), (3, None, "<p>same</p>", 0), (4, "http://b.example/", None, 0),
         (6, "http://c.example/", "", 0), (7, "http://d.example/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n\r\n é\n", 0), (None, "x", "y", 0)]


def test_round_trip(spark):
    path = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int"), path)
    found = assemble_captures(read_archives(spark, path)).collect()
    got = {int(x.metadata.fields["page-id"]): x for x in found}
    assert sorted(got) == [3, 4, 5, 6, 7]
    for page_id, _, html, _ in PAGES[:-1]:
        x, payload = got[page_id].response, (html or "").encode()
        assert x.payload_bytes == len(payload)
        assert x.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert x.payload == (None if page_id in (5, 6) else payload)
    assert {k: v.response.type for k, v in got.items()} == {3: "response", 4: "response", 5: "revisit", 6: "revisit", 7: "response"}
    assert got[5].response.refers_to == got[3].response.record_id
    assert got[5].request.target_uri == "http://a.example/é?q=1%0D%0AX:%20y"
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*.gz"))
    assert text.count(b"WARC-Type: metadata\r\n") == 5


def test_small_payloads_are_never_revisits_if_so_wished(spark):
    path = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string"), path, revisit_bytes=3)
    assert {x.type for x in read_archives(spark, path, with_payload=False).collect()} == {"request", "response", "metadata"}


def test_empty_table(spark):
    path = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert assemble_captures(read_archives(spark, path)).collect() == []


def test_files_are_bounded_by_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_SLICES", 2)
    path = new_work_dir(spark, "archives")
    pages = spark.range(12).selectExpr("id as page_id", "'u' as url", "concat(id, repeat('long page ', 300000)) as html").coalesce(1)
    write_archives(pages, path)
    sizes = [len(gzip.open(f).read()) for f in glob.glob(f"{path.removeprefix('file:')}/*.gz")]
    assert len(sizes) >= 6 and max(sizes) < 7_000_000
    assert read_archives(spark, path, with_payload=False).where("type = 'response'").count() == 12
