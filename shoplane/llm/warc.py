"""Web archives (WARC) with random access.

A whole-file gzip stream can only be read from its start.  The normaliser
inflates it once, writes every record as a gzip member of its own, and keeps the
offset of each member in a sidecar index, from which single records are read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.storage import open_storage
from shoplane.session import run_dir

#: Payloads from this size on are archived once; smaller ones cost less than a reference.
LEAST_SHARED = 1000

#: Uncompressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 256 * 1024 * 1024

#: Compressed bytes of an archive that one task reads.
_READ_TOGETHER = 16 * 1024 * 1024

_READ_BYTES = 1 << 20
_LEVEL = 4
_INDEX_KIND = "archive string, offset long, length long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "")[10:-1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the payload's length but not its bytes."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # Control characters would end the header line.
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "urn:unknown")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def _write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archives of ``pages`` as whole-file gzip streams; one row for each ``archive``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        storage.create_dir(base, recursive=True)
        name, out, packer, written = "", None, None, 0
        names = []

        def finish() -> None:
            if out:
                out.write(packer.flush())
                out.close()

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[row].as_py() for c in batch.columns)
                if out is None or written > ARCHIVE_BYTES:
                    finish()
                    # A repeated task writes new files; only those named in the result count.
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, packer = storage.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(_LEVEL, wbits=31)
                    names.append(name)
                content = record(page_id, url, payload, digest, refers_to, date)
                out.write(packer.compress(content))
                written += len(content)
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "archive string")


def _inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    inflater, data = zlib.decompressobj(wbits=31), stream.read(_READ_BYTES)
    while data:
        piece = inflater.decompress(data, _READ_BYTES)
        if piece:
            yield piece
        data = inflater.unconsumed_tail
        if inflater.eof:
            data = inflater.unused_data or stream.read(_READ_BYTES)
            inflater = zlib.decompressobj(wbits=31)
        elif not data:
            data = stream.read(_READ_BYTES)


def split_members(stream: BinaryIO, out: BinaryIO) -> Iterator[tuple[int, int]]:
    """Rewrite a gzip stream of records with a member for each; yields every member's offset and length."""
    held, at, offset = bytearray(), 0, 0
    pieces = _inflated(stream)

    def more(least: int) -> bool:
        nonlocal at
        if at:
            del held[:at]
            at = 0
        while len(held) < least and (piece := next(pieces, None)):
            held.extend(piece)
        return len(held) >= least

    while len(held) - at or more(1):
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not more(len(held) - at + 1):
                raise ValueError("the archive ends within a record's header")
        size = end - at + 8 + int(headers(bytes(held[at:end]))["content-length"])
        if len(held) - at < size and not more(size):
            raise ValueError("the archive ends within a record")
        packer = zlib.compressobj(_LEVEL, wbits=31)
        member = packer.compress(memoryview(held)[at:at + size].tobytes()) + packer.flush()
        out.write(member)
        yield offset, len(member)
        offset += len(member)
        at += size


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) into ``folder`` so that single records can be read.

    Returns the index: ``archive``, ``offset`` and ``length`` of every record.  It
    also lies beside each archive, as one JSON line for each record in
    ``<archive>.idx``.  Archives with many members are accepted too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = open_storage(folder)
        target.create_dir(base, recursive=True)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                source, path = open_storage(archive)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with source.open_input_stream(path, compression=None) as stream, \
                        target.open_output_stream(f"{base}/{name}", compression=None) as out:
                    index = list(split_members(stream, out))
                with target.open_output_stream(f"{base}/{name}.idx", compression=None) as side:
                    side.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in index).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * len(index), pa.string()), pa.array([o for o, _ in index], pa.int64()),
                     pa.array([n for _, n in index], pa.int64())], ["archive", "offset", "length"])

    return archives.select("archive").mapInArrow(run, _INDEX_KIND)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (``archive``, ``offset``, ``length``) points to.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1) and ``payload``, null for revisits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != opened:
                    storage, path = open_storage(archive)
                    opened, stream = archive, storage.open_input_file(path)
                content = zlib.decompress(stream.read_at(length, offset), wbits=31)
                head, _, block = content[:-4].partition(b"\r\n\r\n")
                fields = headers(head)
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                size = int(headers(http)["content-length"])
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                rows.append((_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                             _page_id(fields.get("warc-refers-to")), size, digest, None if revisit else payload))
                held += len(payload)
                if held > 16 * _READ_BYTES:
                    yield _records(rows)
                    rows, held = [], 0
            if rows:
                yield _records(rows)

    # Neighbouring records are read together; a long archive is read by several tasks.
    near = ["archive", F.floor(F.col("offset") / _READ_TOGETHER)]
    tasks = max(index.select(*near).distinct().count(), 1)
    dealt = index.select("archive", "offset", "length").repartition(tasks, *near).sortWithinPartitions("archive", "offset")
    return dealt.mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "payload binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the index of the records.

    The payload is the page in UTF-8, null as empty.  Of equal payloads of at
    least :data:`LEAST_SHARED` bytes the one with the largest ``page_id`` is
    archived and the others refer to it.  Of rows that repeat a page's id and
    payload each is archived.  Archives are written to the shared folder.
    """
    folder = run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(
        F.col("size") >= LEAST_SHARED).select("page_id", "digest").checkpoint()
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").select(
        "digest", "response").checkpoint()
    # A payload with very many copies meets its response without the pages' content, in a join that Spark can
    # split; the pages themselves are then dealt out by their own ids.
    revisits = digests.join(shared, "digest").where("page_id <> response").select(
        "page_id", "digest", F.col("response").alias("refers_to")).distinct()
    joined = rows.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")
    monolithic = _write_archives(joined, f"{folder}/raw")
    monolithic.write.parquet(f"{folder}/raw-list")
    listed = pages.sparkSession.read.parquet(f"{folder}/raw-list")
    listed = listed.repartition(max(listed.count(), 1))
    normalise(listed, f"{folder}/records").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")
