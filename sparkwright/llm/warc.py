"""WARC archives of crawled pages: distributed writing and sequential reading.

Each task writes its pages to archives of its own, one gzip member per record,
and reports them in a manifest table. Only archives in the manifest count, so a
task that is run again leaves no double records. Each archive is read as a
stream: members are decompressed piece by piece, framed by Content-Length and
held against their digests.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import new_folder, open_folder, stored
from sparkwright.sources import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "<urn:page:%s>"
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
RECORDS = "page_id long, record_type string, target_uri string, refers_to long, payload_digest string, payload_bytes long, intact boolean"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    name = lambda i: PAGE_ID % ("" if i is None else i)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = urllib.parse.quote(url, safe="".join(map(chr, range(33, 127))))
    if revisit:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    fields |= {"WARC-Payload-Digest": "sha1:" + _sha1(payload), "WARC-Block-Digest": "sha1:" + _sha1(block),
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress(header.encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream, read_bytes: int = READ_BYTES) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member of a stream; take all before the next."""
    data = stream.read(read_bytes)
    while data:
        unpack = zlib.decompressobj(wbits=31)

        def pieces():
            nonlocal data
            while not unpack.eof:
                if not data and not (data := stream.read(read_bytes)):
                    raise EOFError("the archive ends within a record")
                piece = unpack.decompress(data, read_bytes)
                data = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
                if piece:
                    yield piece

        yield pieces()
        data = data or stream.read(read_bytes)


def _fields(raw: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])}


def read_record(pieces: Iterator[bytes]) -> dict:
    """A record's fields, its HTTP fields, its payload, and whether length and digests hold."""
    data = b""
    while b"\r\n\r\n" not in data:
        data += next(pieces)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    parts = [rest, *pieces]
    body = b"".join(parts)
    block = body[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    intact = len(block) == length and body[length:] == b"\r\n\r\n" and fields["warc-block-digest"] == "sha1:" + _sha1(block)
    if fields["warc-type"] == "response":
        intact = intact and fields["warc-payload-digest"] == "sha1:" + _sha1(payload)
    return {"fields": fields, "http": _fields(http), "payload": payload, "intact": intact}


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns the manifest ``archive, records``.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one
    with the largest ``page_id`` is a response and the others revisit it; rows
    that repeat that id are responses too. Null html is an empty payload.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    # Stored first: the join then meets two plain tables, and Spark can split a digest that many pages share.
    rows = (pages.join(stored(repeated, "repeated-payloads").withColumn("repeats", F.lit(True)), "digest", "left")
            .select("page_id", "url", "payload", "first_id",
                    (F.coalesce("repeats", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("revisit")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        out, archives = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= archive_bytes:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    archives.append([name, 0])
                page_id, url, body, first_id, revisit = (c[i].as_py() for c in batch.columns)
                out.write(record(page_id, url, body, first_id, revisit, date))
                archives[-1][1] += 1
        if out:
            out.close()
        names, records = zip(*archives) if archives else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(records, pa.int64())], ["archive", "records"])

    return stored(rows.mapInArrow(write, "archive string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """A row per record of the archives that ``manifest`` lists under ``folder``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose own ``payload`` is empty. A record whose length or
    digests do not hold has ``intact`` false; an archive that ends within a
    record is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("intact", pa.bool_())] + [("payload", pa.binary())] * with_payload)

    def page(name: str | None) -> int | None:
        return int(name[10:-1]) if name and name[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        rows, size = [], 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for pieces in members(stream):
                        r = read_record(pieces)
                        f = r["fields"]
                        rows.append({"page_id": page(f["warc-record-id"]), "record_type": f["warc-type"],
                                     "target_uri": f.get("warc-target-uri"), "refers_to": page(f.get("warc-refers-to")),
                                     "payload_digest": f["warc-payload-digest"].removeprefix("sha1:"),
                                     "payload_bytes": int(r["http"]["content-length"]), "intact": r["intact"]}
                                    | ({"payload": r["payload"]} if with_payload else {}))
                        size += 200 + len(r["payload"]) * with_payload
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive").repartition(max(1, manifest.count()))
    return archives.mapInArrow(read, RECORDS + ", payload binary" * with_payload)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read them back, and describe each record."""
    folder = new_folder(pages.sparkSession, "warc")
    records = read_archives(write_archives(pages, folder), folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri", "intact")


def archived_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages and read the archives back."""
    return archived_pages(read_table(spark, sf_dir, "pages"))
