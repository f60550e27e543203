"""Web archives in ZIP packages: writing them, and reading single records without unpacking.

A package stores a WARC file, one gzip member per record, and an index of the records'
places in it. The reader finds both through the package's central directory and then reads
each record by its byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20     # a package is closed when its records reach this size
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``uri``, and the path in it."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def record_bytes(record_id: str, url: str, payload: bytes, sha1: str, refers_to: str | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header but not the payload."""
    block = HTTP.format(len(payload)).encode() + (b"" if refers_to is not None else payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": " ".join(url.split()),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write packages under ``folder``; returns one row (``path``) per package.

    ``records`` has ``record_id``, ``url``, ``payload`` (binary), ``sha1`` (hex) and
    ``refers_to`` (null for a response). Every attempt of a task writes files of its own, so
    those of a lost attempt are never named in the result; write the result before using it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        store.create_dir(base)
        rows = (r for b in batches for r in zip(*(b.column(c) for c in (
            "record_id", "url", "payload", "sha1", "refers_to")), strict=True))
        row = next(rows, None)
        while row:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(WARC), "w", force_zip64=True) as warc:
                    while row and at < PACKAGE_BYTES:
                        record_id, url, payload, sha1, refers_to = (x.as_py() for x in row)
                        data = record_bytes(record_id, url or "", payload or b"", sha1, refers_to)
                        warc.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return records.select("record_id", "url", "payload", "sha1", "refers_to").mapInArrow(run, "path string")


def _unpack(layout: str, data: bytes, at: int = 0) -> tuple:
    return struct.unpack_from("<" + layout, data, at)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the bytes of each uncompressed member lie: name to offset and length.

    Sizes and offsets that do not fit 32 bits are taken from the ZIP64 records.
    """
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, at = _unpack("2L", tail, end + 12)
    if end >= 20 and tail[end - 20: end - 16] == b"PK\x06\x07":
        length, at = _unpack("2Q", file.read_at(56, _unpack("Q", tail, end - 12)[0]), 40)
    directory, members, i = file.read_at(length, at), {}, 0
    while directory[i: i + 4] == b"PK\x01\x02":
        method, = _unpack("H", directory, i + 10)
        packed, whole, n_name, n_extra, n_note = _unpack("2L3H", directory, i + 20)
        start, = _unpack("L", directory, i + 42)
        name = directory[i + 46: i + 46 + n_name].decode()
        j, stop = i + 46 + n_name, i + 46 + n_name + n_extra
        while j + 4 <= stop:
            kind, n = _unpack("2H", directory, j)
            if kind == 1:      # holds, in this order, only the values that are full below
                wide = iter(_unpack(f"{n // 8}Q", directory, j + 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                start = next(wide) if start == 0xFFFFFFFF else start
            j += 4 + n
        if method == 0:
            own_name, own_extra = _unpack("2H", file.read_at(30, start), 26)
            members[name] = (start + 30 + own_name + own_extra, packed)
        i = stop + n_note
    return members


def read_record(data: bytes) -> dict:
    """The fields of one compressed record; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"record_id": fields["WARC-Record-ID"][1:-1], "record_type": kind, "url": fields["WARC-Target-URI"],
            "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None, "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": payload if kind == "response" else None}


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in ``path``, read by its byte range in the package."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b.column("path")):
            store, inner = file_system(path)
            with store.open_input_file(inner) as file:
                members = stored_members(file)
                warc, (index_at, index_size) = members[WARC][0], members[INDEX]
                places = [json.loads(x) for x in file.read_at(index_size, index_at).splitlines()]
                found, held = [], 0
                for p in places:
                    found.append(read_record(file.read_at(p["length"], warc + p["offset"])))
                    held += found[-1]["payload_bytes"]
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, RECORD)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, RECORD)

    schema = ("record_id string, record_type string, url string, refers_to string, "
              "payload_digest string, payload_bytes bigint, payload binary")
    return packages.select("path").mapInArrow(run, schema)


def mark_revisits(pages: DataFrame, key: str, min_bytes: int = 0) -> DataFrame:
    """Add ``first`` to rows with a ``payload``: the least ``key`` that has the same payload.

    It is null for the row of that key itself and for payloads below ``min_bytes``. Rows
    without a key revisit a row that has one. Only keys and digests are grouped, so a payload
    with very many copies costs one partial minimum per task.
    """
    digest = F.sha1("payload").alias("sha1")
    first = pages.where(F.octet_length("payload") >= min_bytes).groupBy(digest).agg(F.min(key).alias("first"))
    same = F.col("first").eqNullSafe(F.col(key))
    return pages.withColumn("sha1", digest).join(first, "sha1", "left").withColumn(
        "first", F.when(~same, F.col("first")))
