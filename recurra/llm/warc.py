"""Web captures as WARC archives: writing, reading, and joining the records of each capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import SLICE_BYTES, slices, stored

#: Slices of pages (SLICE_BYTES each, or one longer page) of one archive file. Readers take a file at a time.
FILE_SLICES = 16
#: What stands between two records.
GAP = "\r\n\r\n"

RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
           "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, page_id: int, headers: dict[str, str | None], block: str) -> str:
    role = "response" if kind == "revisit" else kind
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:capture:{page_id}:{role}>"} | headers
    head["Content-Length"] = str(len(block.encode()))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n{block}"


def _records(page_id: int, url: str | None, html: str, digest: str, original: int | None, date: str) -> Iterator[str]:
    """The request, response (or revisit) and metadata records of a capture."""
    url = None if url is None else re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    common = {"WARC-Target-URI": url, "WARC-Date": date}
    answer = f"<urn:capture:{page_id}:response>"
    size = len(html.encode())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    kind = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if original is None:
        yield _record("response", page_id, common | kind, http + html)
    else:
        kind |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:capture:{original}:response>"}
        yield _record("revisit", page_id, common | kind, http)
    joined = common | {"WARC-Concurrent-To": answer}
    yield _record("request", page_id, joined | {"Content-Type": "application/http; msgtype=request"}, f"GET {url or '/'} HTTP/1.1\r\n\r\n")
    yield _record("metadata", page_id, joined | {"Content-Type": "application/warc-fields"}, f"page-id: {page_id}\r\n")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write captures (page_id, url, html) as gzipped WARC files into the new folder `path`.

    Of captures with equal payloads of at least `revisit_bytes` bytes, the one with the smallest
    page_id is stored; the others become revisit records that refer to it. A null html is empty; a
    null url has no target URI; rows without a page_id are left out.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [(t or "").encode() for t in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array([payload_digest(t) for t in html], pa.string()),
                                              pa.array([len(t) for t in html], pa.int64())], names=["page_id", "digest", "size"])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            rows = zip(*(piece.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "original")))
            records = GAP.join(r for i, u, h, d, o in rows for r in _records(i, u, h or "", d, o, date))
            yield pa.RecordBatch.from_arrays([pa.array([records], pa.string())], names=["value"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html").where("page_id is not null")
    known = stored(pages.select("page_id", "html").mapInArrow(digests, "page_id long, digest string, size long"), "payload-digests")
    first = known.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("original"))
    known = known.join(first, "digest", "left").select("page_id", "digest", F.when(
        (F.col("size") >= revisit_bytes) & (F.col("original") < F.col("page_id")), F.col("original")).alias("original"))
    records = pages.join(known, "page_id").mapInArrow(render, "value string")
    records.write.option("lineSep", GAP).option("compression", "gzip").option("maxRecordsPerFile", FILE_SLICES).text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, by their stated lengths."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        fields, payload = {}, block
        kind = head.get("content-type", "")
        if kind.startswith("application/http"):
            start, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(start.decode().split("\r\n")[1:])
        elif kind == "application/warc-fields":
            fields = _fields(block.decode().split("\r\n"))
        revisit = head["warc-type"] == "revisit"
        yield {"record_id": head.get("warc-record-id"), "type": head["warc-type"], "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
               "payload_bytes": int(fields.get("content-length", 0)) if revisit else len(payload),
               "fields": list(fields.items()), "payload": None if revisit else payload}


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, gzipped or not.

    payload_digest and payload_bytes are those of the payload read (revisits: those they state).
    """
    columns = [c for c in RECORDS.split(", ") if with_payload or c != "payload binary"]
    names = [c.split()[0] for c in columns]
    kinds = {"payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in names], names=names)
        for files in batches:
            for content in files.column("content"):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = gzip.open(stream)
                rows, held = [], 0
                for r in parse_archive(stream):
                    rows.append(r if with_payload else r | {"payload": None})
                    held += 500 + len(rows[-1]["payload"] or b"")
                    if held > SLICE_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(parse, ", ".join(columns))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the request, response and metadata records of each capture into one nested row.

    Records belong together when they name the same record as concurrent, or are that record.
    Returns capture_id (that record's id) and request, response (or revisit) and metadata: structs
    of the records' columns, null where a capture lacks one. Of repeated records one is taken.
    """
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*(
        F.first(F.when(F.col("type").isin(types), record), ignorenulls=True).alias(name) for name, types in kinds.items()))
