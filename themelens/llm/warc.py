"""Web archives in WARC format with a Zstandard dictionary for each file.

An archive starts with a skippable frame that holds the dictionary, trained on
the archive's own records. Each record is a frame of its own, so a reader can
start at any record once it has the dictionary. Pages with equal payloads are
stored once; the others are revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import read, saved
from themelens.session import new_work_dir

# Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records are gathered up to this size, then written as one archive.
ARCHIVE_BYTES = 32 << 20
# Of an archive's records, evenly spread ones of about this size train the dictionary.
SAMPLE_BYTES = 4 << 20
# Fixed lengths of a dictionary's segments and their matches; without them the training tries many.
SEGMENTS = {"k": 1024, "d": 8}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: dict, date: str) -> bytes:
    """The record of a page: ``page_id, url, html``, and ``refers_to`` if it is a revisit."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    first = page["refers_to"]
    body = http.encode() + (payload if first is None else b"")
    name = lambda i: f"<urn:page:{quote(str(i), safe='')}>" if i is not None else "<urn:page:>"
    headers = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(body)}
    if page["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if first is not None:
        headers |= {"WARC-Refers-To": name(first), "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def write_archive(file: BinaryIO, records: list[bytes]) -> None:
    """Write records behind a dictionary of their own; too few to train on serve as it themselves."""
    import zstandard

    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = [r[:DICTIONARY_BYTES] for r in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, **SEGMENTS)
    except zstandard.ZstdError:
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES])
    data = dictionary.as_bytes()
    file.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for record in records:
        file.write(compressor.compress(record))


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    import zstandard

    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    frame, parts, rest = decompressor.decompressobj(), [], b""
    while chunk := rest or file.read(1 << 16):
        parts.append(frame.decompress(chunk))
        rest = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = decompressor.decompressobj(), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record written by :func:`warc_record`."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    page = lambda key: unquote(headers[key][10:-1]) or None if key in headers else None
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (length, digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"),
            "payload_bytes": length, "payload_digest": digest, "record_type": headers["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if headers["WARC-Type"] == "response" else None}


def write_warc(pages: DataFrame, folder: str, revisit_from_bytes: int = 0) -> DataFrame:
    """Archive every row of ``page_id, url, html`` under ``folder``; returns ``path, records``.

    A null html is an empty payload, a null url has no target header. Of equal
    payloads of at least ``revisit_from_bytes`` the smallest ``page_id`` is a
    response and the others revisit it; rows that repeat that id are responses
    too. The returned table lists the archives that count: a task that was lost
    and run again leaves a file that is not in it.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_key"))
    firsts = saved(keyed.where(F.octet_length(html) >= revisit_from_bytes)
                   .groupBy("payload_key").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1 AND first_id IS NOT NULL").drop("n"), "repeated-payloads")
    records = (keyed.join(firsts, "payload_key", "left")
               .select("page_id", "url", "html", F.expr("if(page_id <=> first_id, NULL, first_id)").alias("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(records: list[bytes]) -> pa.RecordBatch:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}") as file:
            write_archive(file, records)
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, 100):
                for page in batch.slice(k, 100).to_pylist():
                    held.append(warc_record(page, date))
                    size += len(held[-1])
                    if size >= ARCHIVE_BYTES:
                        yield store(held)
                        held, size = [], 0
        if held:
            yield store(held)

    return saved(records.mapInArrow(archive, "path string, records long"), "archive-list")


def read_warc(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the listed archives; ids come back as strings."""
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    if with_payload:
        columns, schema = [*columns, "payload"], schema + ", payload binary"
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    arrow = pa.schema(list(zip(columns, types)))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(name) as file:
                    for record in read_archive(file):
                        rows.append(parse_record(record))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    # Archives are few and large, so each gets a task of its own.
    return archives.repartition(max(1, archives.count())).mapInArrow(load, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    pages = read(spark, tables_dir, "pages")
    records = read_warc(write_warc(pages, new_work_dir(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return (records.drop("url").withColumn("page_id", F.col("page_id").cast(kind))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))
