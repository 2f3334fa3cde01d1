"""Web pages as WARC archives: one gzip member a record, written by Spark tasks and read in sequence.

Records with equal payloads are stored once, as the response with the smallest
page id; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.tables import broadcast_if_small
from dimflow.session import checkpoint_root

READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; line breaks inside a value are percent-encoded, and fields without a value left out."""
    lines = [first, *(f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One compressed record; a revisit keeps the length and digest of the payload, not the payload."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_ID if page_id is not None else 'urn:uuid:'}{uuid.uuid4() if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": f"<{_PAGE_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, read and unpacked piece by piece."""
    pending = b""
    while pending or (pending := stream.read(READ_BYTES)):
        member, parts = zlib.decompressobj(31), []
        while True:
            parts.append(member.decompress(pending))
            pending = member.unused_data
            if member.eof:
                break
            pending = stream.read(READ_BYTES)
            if not pending:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record, after checking its length and digests."""
    for member in _members(stream):
        start = member.index(b"\r\n\r\n") + 4
        fields = _fields(member[: start - 4])
        block = member[start : start + int(fields["Content-Length"])]
        if len(block) != int(fields["Content-Length"]) or member[start + len(block) :] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('WARC-Record-ID')}: the record is longer or shorter than it says")
        at = block.index(b"\r\n\r\n") + 4
        payload = block[at:]
        if fields["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
            raise ValueError(f"{fields.get('WARC-Record-ID')}: the block does not match its digest")
        if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise ValueError(f"{fields.get('WARC-Record-ID')}: the payload does not match its digest")
        yield fields, _fields(block[: at - 4]), payload


def write_archives(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url: str = "url", html: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write one archive a task into ``folder``, on any store that pyarrow opens by its address.

    Returns the archives' ``path`` and ``n_records``, checkpointed: only files
    of tasks that ended well are listed, so a lost executor leaves at most an
    unlisted file.  A null html is an empty payload.  Payloads shorter than
    ``least_revisit_bytes`` are always stored.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    long_enough = rows.where(F.length("payload") >= least_revisit_bytes)
    repeated = long_enough.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    firsts = broadcast_if_small(repeated.select("digest", "first").checkpoint())
    marked = rows.join(firsts, "digest", "left").select("id", "url", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, count = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, target, content, refers_to in zip(*(batch.column(i) for i in range(4))):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(warc_record(page_id.as_py(), target.as_py(), content.as_py(), date, refers_to.as_py()))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder.rstrip('/')}/{name}", "n_records": count}])

    return marked.mapInArrow(run, "path string, n_records bigint").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, read in sequence and checked.

    Each partition of ``archives`` is one task; what ``write_archives`` returns
    has one archive in each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, and the full
    payload's ``payload_bytes`` and ``payload_digest``; ``payload`` is null for
    revisits.
    """
    number = lambda text: int(m[1]) if text and (m := re.fullmatch(rf"<{_PAGE_ID}(-?\d+)>", text)) else None
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for fields, http, payload in read_records(stream):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": number(fields["WARC-Record-ID"]),
                            "url": fields.get("WARC-Target-URI"),
                            "record_type": fields["WARC-Type"],
                            "refers_to": number(fields.get("WARC-Refers-To")),
                            "payload_bytes": int(http["Content-Length"]),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "payload": None if revisit else payload,
                        }
                    )
                    size += len(payload)
                    if size > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, types)

    return archives.select("path").mapInArrow(run, schema)
