"""WARC archives of web pages, written and read in chunks.

Each task writes gzip archives with one member a record.  A payload that an earlier
choice of record already holds is stored as a revisit, without its bytes.  Reading
gives a table of chunks: a payload of any size becomes rows of bounded size with a
running length and digest, so no record is held whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_path, scratch_table
from comptoir.session import ship_library

CHUNK = 1 << 20
#: Bytes after which a task starts another archive.
ARCHIVE = 1 << 28
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = (1 << 128) - 1


def record_id(page_id: int | None) -> str:
    """The page's id as a UUID, from which :func:`page_of` reads it back."""
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number == _NO_ID else number - (1 << 64) * (number >> 63)


def _head(page_id: int | None, url: str | None, refers_to: int | None, revisit: bool, digest: str, size: int, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(refers_to)}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else size)}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        task, out, records, size = TaskContext.get(), None, 0, 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["archive", "records"])
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "keeper", "html"))
            for page_id, url, keeper, html in zip(*columns):
                if out is None:
                    name, records, size = f"{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, keeper, payload = page_id.as_py(), keeper.as_py(), html.as_buffer() if html.is_valid else b""
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                revisit, payload = keeper != page_id, memoryview(payload)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                size += out.write(member.compress(_head(page_id, url.as_py(), keeper, revisit, digest, len(payload), date)))
                for at in range(0, 0 if revisit else len(payload), CHUNK):
                    size += out.write(member.compress(payload[at:at + CHUNK]))
                size += out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
                if size >= ARCHIVE:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()
    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2025-01-01T00:00:00Z") -> tuple[DataFrame, str]:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal html (null: empty) the one with the largest page_id becomes a
    response, the others revisit it.  Pages without page_id are responses.  Returns the
    list of finished archives (``archive``, ``records``) and their folder, which every
    executor must reach; files of tasks that failed are not in the list.
    """
    ship_library(pages.sparkSession)
    folder = folder or scratch_path(pages.sparkSession, "warc")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keepers = rows.where("page_id is not null").groupBy(payload.alias("payload")).agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.withColumn("payload", payload).hint("merge").join(keepers, "payload", "left")
    rows = rows.select("page_id", "url", F.when(F.col("page_id").isNotNull(), F.coalesce("keeper", "page_id")).alias("keeper"), "html")
    return scratch_table(rows.mapInArrow(_write(folder, date), "archive string, records long"), "archives"), folder


CHUNKS = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ")
        found[name.lower()] = value
    return found


def _records(stream: gzip.GzipFile) -> Iterator[tuple]:
    while stream.readline():
        warc = _fields(stream)
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left, chunk, size, digest = int(warc["content-length"]) - (stream.tell() - start), 0, 0, hashlib.sha1()
        known = (page_of(warc["warc-record-id"]), warc["warc-type"], page_of(warc["warc-refers-to"]) if "warc-refers-to" in warc else None,
                 warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]))
        while True:
            data = stream.read(min(CHUNK, left))
            if left and not data:
                raise EOFError(f"record {warc['warc-record-id']} is cut short")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield *known, chunk, data, size, base64.b32encode(digest.digest()).decode(), not left
            if not left:
                break
            chunk += 1
        stream.read(4)


def _read(folder: str, data: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [x.split()[0] for x in CHUNKS.split(", ")]
        arrow = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{archive}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream):
                        held += len(row[6])
                        rows.append(row if data else (*row[:6], None, *row[7:]))
                        if held >= 8 * CHUNK or len(rows) == 4096:
                            yield arrow(rows)
                            rows, held = [], 0
                if rows:
                    yield arrow(rows)
    return run


def read_chunks(archives: DataFrame, folder: str, data: bool = True) -> DataFrame:
    """Chunks of all records of the listed archives, at most 1 MiB each.

    ``payload_digest`` and ``payload_bytes`` are those of the record's headers and describe
    the full payload, also of a revisit.  ``bytes_so_far`` and ``digest_so_far`` are counted
    from what was read; on the last chunk of a response they cover the payload.  A record
    without payload has one empty chunk.  Without ``data`` the bytes are read but not returned.
    """
    ship_library(archives.sparkSession)
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(_read(folder, data), CHUNKS)
