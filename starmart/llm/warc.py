"""WARC archives: write pages, turn whole-file gzip streams into seekable archives, read them back.

Some crawlers gzip an archive as one stream, which has to be inflated from its
start to reach any record. The normaliser inflates such a stream once, writes
every record again as a gzip member of its own and keeps an index of the
members' offsets beside the archive. Archives lie in a folder that every
executor reaches; a repeated task writes new files, and only the files that a
task reports are read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices

# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
# Records are added to an archive until it holds so many bytes before compression.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window bits for gzip framing
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> list[bytes]:
    """A response record, or a revisit record without the payload, in parts."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    stored = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '%20', url or '')}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(stored)}"]
    return ["\r\n".join(lines).encode(), b"\r\n\r\n", http, stored, b"\r\n\r\n"]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; returns their names.

    Of the pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one
    with the smallest id is stored in full and the others refer to it. A null
    html counts as empty. The files are written when the result is evaluated.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest"))
    narrow = keyed.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (narrow.join(first.drop("n"), "digest").where("page_id > refers_to").distinct())
    records = keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        store.create_dir(path)
        rows = (row for part in text_slices(batches, "html") for row in part.to_pylist())
        row = next(rows, None)
        while row:
            name, size = f"{uuid.uuid4().hex}.warc.gz", 0
            packer = zlib.compressobj(LEVEL, wbits=GZIP)
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    for part in _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"],
                                        row["refers_to"], date):
                        size += len(part)
                        out.write(packer.compress(part))
                    row = next(rows, None)
                out.write(packer.flush())
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return records.mapInArrow(write, "archive string")


class _Inflated:
    """A gzip file read as one text of bytes, whatever its number of members."""

    def __init__(self, file: BinaryIO):
        self.file, self.ready = file, bytearray()
        self.inflater = zlib.decompressobj(GZIP)

    def _more(self) -> bool:
        data = self.inflater.unused_data
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(GZIP)
        data = data or self.file.read(READ_BYTES)
        if data:
            self.ready += self.inflater.decompress(data)
        return bool(data)

    def header(self) -> bytes:
        """Up to and with the next empty line; nothing at the end of the file."""
        start = 0
        while (at := self.ready.find(b"\r\n\r\n", start)) < 0:
            start = max(0, len(self.ready) - 3)
            if not self._more():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        return self.take(at + 4)

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("the archive ends inside a record")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if v}


def normalise_stream(source: BinaryIO, out: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy the records of a gzipped archive, a member each; yields offset and length of each member."""
    inflated, offset = _Inflated(source), 0
    while header := inflated.header():
        packer = zlib.compressobj(LEVEL, wbits=GZIP)
        length = out.write(packer.compress(header)) or 0
        left = int(_fields(header)["content-length"]) + 4
        while left:
            part = inflated.take(min(left, READ_BYTES))
            left -= len(part)
            length += out.write(packer.compress(part)) or 0
        length += out.write(packer.flush()) or 0
        yield offset, length
        offset += length


def normalise_archives(archives: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite the named archives of ``folder`` into ``target``; returns the new names and record counts.

    Beside each archive lies ``<name>.offsets``: a line with offset and length for every record.
    """

    def normalise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), (target_store, target_path) = _open_folder(folder), _open_folder(target)
        target_store.create_dir(target_path)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (store.open_input_stream(f"{path}/{archive}", compression=None) as source,
                      target_store.open_output_stream(f"{target_path}/{name}", compression=None) as out,
                      target_store.open_output_stream(f"{target_path}/{name}.offsets") as index):
                    count = 0
                    for offset, length in normalise_stream(source, out):
                        index.write(f"{offset}\t{length}\n".encode())
                        count += 1
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return archives.select("archive").mapInArrow(normalise, "archive string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of normalised archives, each inflated on its own at its indexed offset.

    page_id, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and the html (null for a revisit). A stored payload is
    measured and hashed again; a revisit states those of its response.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{archive}.offsets") as index:
                    members = [tuple(map(int, line.split())) for line in index.read().splitlines()]
                with store.open_input_file(f"{path}/{archive}") as file:
                    rows, size = [], 0
                    for offset, length in members:
                        rows.append(_page(zlib.decompress(file.read_at(length, offset), GZIP)))
                        size += len(rows[-1]["html"] or "")
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return archives.select("archive").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, html string")


SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def _page(record: bytes) -> dict:
    header, _, block = record.partition(b"\r\n\r\n")
    http, _, rest = block.partition(b"\r\n\r\n")
    fields = _fields(header)

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    row = {"page_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to")}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(_fields(http)["content-length"]), "html": None,
                      "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:")}
    payload = rest[:-4]
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                  "html": payload.decode()}
