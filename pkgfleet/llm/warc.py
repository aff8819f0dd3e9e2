"""WARC archives with a two-level capture index.

Writing: every task writes its pages to an archive of its own, one compressed
record each. Of equal payloads one record holds the content, the others are
revisits that refer to it. Captures (where each record lies) are then sorted by
reversed-host URL key and written in compressed blocks; a sparse directory at
the end of each index file has the first key of every block.

Reading: requests are sorted like the index. A task finds the index file and the
block by binary search, reads just that block, and learns file, offset and
length. The records are then read by range, in the order in which they lie.

Archives are files below the work folder that all executors share. A task that
is repeated writes a new file; only files named by finished tasks are used.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.storage import given_id, rank_id, stored
from pkgfleet.llm.urls import reversed_host_key
from pkgfleet.sources.locations import fresh_location

BLOCK_CAPTURES = 1000
ARCHIVE_BYTES = 1 << 30
_ROWS_PER_BATCH = 256
_DATE = "2000-01-01T00:00:00Z"
_CAPTURE = "key string, id long, file string, offset long, length long"


class Archive(NamedTuple):
    """Where the archives lie, and ``(first_key, first_id, file, offset, length)`` of each index file's directory, in order."""

    folder: str
    index: list[tuple[str, int, str, int, int]]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return files, path


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit without the payload but with the headers that came with it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    content = http + (payload if refers_to is None else b"")
    lines.append(f"Content-Length: {len(content)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def _parsed(record: bytes) -> dict:
    """The fields of a record; a payload that doesn't match its digest raises ``ValueError``."""
    warc, rest = _headers(record)
    http, payload = _headers(rest[: int(warc["Content-Length"])])
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    page = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
    return {
        "page_id": page("WARC-Record-ID"),
        "record_type": warc["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(http["Content-Length"]),
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def _write_records(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(id, url, key, refers_to, payload)``; a capture for each record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        out, name = None, ""
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                page, url, key, refers_to, payload = (column[row].as_py() for column in batch.columns)
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                packed = _gzip(_record(page, url, payload, refers_to))
                found.append({"key": key, "id": page, "file": name, "offset": out.tell(), "length": len(packed)})
                out.write(packed)
            if found:
                yield pa.RecordBatch.from_pylist(found)
        if out is not None:
            out.close()

    return pages.mapInArrow(write, _CAPTURE)


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted captures in blocks; a row for each index file says where its directory lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, directory, out, lines = f"{uuid.uuid4().hex}.cdx.gz", [], None, []

        def close_block() -> None:
            packed = _gzip("\n".join(map(json.dumps, lines)).encode())
            directory.append([lines[0][0], lines[0][1], out.tell(), len(packed)])
            out.write(packed)
            lines.clear()

        for batch in batches:
            if out is None and batch.num_rows:
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            for capture in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(capture)
                if len(lines) == BLOCK_CAPTURES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            at, packed = out.tell(), _gzip(json.dumps(directory).encode())
            out.write(packed)
            out.close()
            first = {"key": directory[0][0], "id": directory[0][1], "file": name, "offset": at, "length": len(packed)}
            yield pa.RecordBatch.from_pylist([first])

    return captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(write, _CAPTURE)


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> Archive:
    """Archive every page, and index the captures.

    Of equal payloads of at least ``least_bytes``, the one with the smallest id is
    stored and the others refer to it; of repeated rows with that id, one is stored.
    A null page has an empty payload, a null URL an empty key, and a missing id ranks
    last. Other columns are ignored.
    """
    folder = fresh_location(pages.sparkSession, "archive")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    # Numbered once and written, so that both readers below see the same numbers.
    rows = stored(
        pages.select(rank_id(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "archive-pages",
    )
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("id", "row", F.sha1("payload").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    firsts = stored(firsts, "archive-firsts")
    revisits = stored(
        digests.join(firsts, "digest").where("row != first.row").select("row", F.col("first.id").alias("refers_to")), "archive-revisits"
    )
    records = rows.join(revisits, "row", "left").select("id", "url", reversed_host_key(F.col("url")).alias("key"), "refers_to", "payload")
    records = records.withColumn("key", F.coalesce("key", F.lit(")")))
    captures = stored(_write_records(records, folder), "captures")
    index = stored(_write_index(captures, folder), "capture-index")
    return Archive(folder, sorted(tuple(row) for row in index.collect()))  # one row for each index file


def find_captures(archive: Archive, requests: DataFrame) -> DataFrame:
    """Captures of ``requests(key, id)``; a repeated request counts once."""
    folder, index = archive
    starts = [(key, page) for key, page, *_ in index]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        known: dict[tuple, list] = {}

        def read(place: tuple) -> list:
            """A directory or block; the latest few stay, since requests come in order."""
            if place not in known:
                if len(known) > 4:
                    known.pop(next(iter(known)))
                name, offset, length = place
                with files.open_input_file(f"{path}/{name}") as file:
                    text = zlib.decompress(file.read_at(length, offset), wbits=31).decode()
                known[place] = json.loads(text) if text.startswith("[[") else [*map(json.loads, text.split("\n"))]
            return known[place]

        last = None
        for batch in batches:
            found = []
            for request in zip(*(column.to_pylist() for column in batch.columns)):
                if request == last:
                    continue
                last = request
                # The request may begin in the block before the first one that starts with it.
                for _, _, name, offset, length in index[max(0, _before(starts, request)) :]:
                    directory = read((name, offset, length))
                    keys = [(key, page) for key, page, *_ in directory]
                    if keys[0] > request:
                        break
                    for key, page, at, size in directory[max(0, _before(keys, request)) :]:
                        if (key, page) > request:
                            break
                        found.extend(c for c in read((name, at, size)) if (c[0], c[1]) == request)
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(("key", "id", "file", "offset", "length"), c)) for c in found])

    ordered = requests.select("key", "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(search, _CAPTURE)


def _before(keys: list[tuple], wanted: tuple) -> int:
    """The last place whose key is smaller than ``wanted``."""
    low, high = 0, len(keys)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if keys[middle] < wanted else (low, middle)
    return low - 1


def read_records(archive: Archive, captures: DataFrame) -> DataFrame:
    """The records at ``captures``, read by range in the order in which they lie."""
    folder = archive.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_PER_BATCH):
                records = []
                for wanted, offset, length in zip(*(column.to_pylist() for column in batch.slice(at, _ROWS_PER_BATCH).columns)):
                    if wanted != name:
                        if file is not None:
                            file.close()
                        name, file = wanted, files.open_input_file(f"{path}/{wanted}")
                    records.append(_parsed(zlib.decompress(file.read_at(length, offset), wbits=31)))
                yield pa.RecordBatch.from_pylist(records, schema=schema)
        if file is not None:
            file.close()

    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
            "record_type": pa.string(),
            "refers_to": pa.int64(),
            "payload": pa.binary(),
        }
    )
    places = captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    records = places.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    return records.withColumns({"page_id": given_id("page_id"), "refers_to": given_id("refers_to")})


def read_pages(archive: Archive, pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Look up ``pages`` by URL and id, and read their records."""
    key = F.coalesce(reversed_host_key(F.col(url_col)), F.lit(")"))
    requests = pages.select(key.alias("key"), rank_id(id_col).alias("id"))
    return read_records(archive, stored(find_captures(archive, requests), "found-captures"))
