"""Web archives (WARC) of pages, with a two-level index of their captures.

Every task writes its pages as one archive of separately compressed records. The
captures are then sorted by reversed-host URL key into compressed index blocks, and a
sparse directory keeps the first key and the place of each block. A lookup finds its
blocks by binary search in the directory and reads only their bytes, then the records.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.storage import open_folder, stored
from starling.session import work_path

BLOCK_LINES = 3000
# Bytes of archives that one task reads back.
READ_BYTES = 8 << 20
CAPTURES = "url_key string, page_id long, digest string, archive string, offset long, length long"
DIRECTORY = "first_key string, last_key string, index_file string, offset long, length long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload binary")
UNSAFE = re.compile(r"[\x00-\x20\x7f<>\"]")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; ``-`` for none."""
    if not url:
        return "-"
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL
        return safe(url).lower()
    labels = ",".join(reversed(host.removeprefix("www.").split("."))) + (f":{port}" if port else "")
    return safe(f"{labels}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""))


def safe(url: str) -> str:
    """``url`` with white space, control characters, quotes and angle brackets percent-encoded."""
    return UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One compressed WARC record; a revisit leaves the payload to the record it refers to."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if revisit else http + payload
    name = "" if page_id is None else page_id
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    if url:
        head.append(f"WARC-Target-URI: {safe(url)}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress("\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n") + packed.flush()


def parse_record(packed: bytes) -> tuple:
    """The fields of ``RECORDS`` from a compressed record; a revisit has no payload."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    content = rest[:int(fields["Content-Length"])]
    http, _, payload = content.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"),
            fields.get("WARC-Target-URI"), payload)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors reach."""
    system, inner = open_folder(path)
    system.create_dir(inner, recursive=True)
    return system, inner


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives in ``folder``; returns the captures.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the
    largest ``page_id`` is a response and the others revisit it. Null html is an empty
    payload. Pages with a null id are always responses, and so are all rows that share
    the largest id. A retried task writes a new archive; the captures name the one that counts.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    prints = stored(pages.where(F.octet_length(payload) >= least_revisit_bytes)
                    .select("page_id", F.sha1(payload.cast("binary")).alias("print")), "payload-hashes")
    repeated = stored(prints.groupBy("print").agg(F.max("page_id").alias("refers_to"), F.count("page_id").alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    revisits = stored(prints.join(repeated, "print").where("page_id < refers_to").select("page_id", "refers_to")
                      .distinct(), "revisits")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        archive = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        system, inner = _open_folder(folder)
        offset = 0
        with system.open_output_stream(f"{inner}/{archive}", compression=None) as out:
            for batch in batches:
                captures = []
                for page_id, url, html, refers_to in zip(*(batch.column(n) for n in ("page_id", "url", "html", "refers_to"))):
                    page_id, url, refers_to = page_id.as_py(), url.as_py(), refers_to.as_py()
                    body = (html.as_py() or "").encode()
                    packed = record(page_id, url, body, refers_to, refers_to is not None, date)
                    captures.append((url_key(url), page_id, base64.b32encode(hashlib.sha1(body).digest()).decode(),
                                     archive, offset, len(packed)))
                    out.write(packed)
                    offset += len(packed)
                yield _table(captures, CAPTURES)

    return stored(rows.mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the sorted captures as compressed blocks in ``folder``; returns the block directory."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"index-{task.partitionId():06d}-{task.taskAttemptId()}.cdxj.gz"
        system, inner = _open_folder(folder)
        offset, waiting = 0, []
        with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
            def block() -> tuple:
                nonlocal offset, waiting
                lines = [f"{k} {json.dumps(dict(id=i, digest=d, filename=a, offset=o, length=n))}\n" for k, i, d, a, o, n in waiting]
                packed = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packed.compress("".join(lines).encode()) + packed.flush()
                out.write(data)
                entry = (waiting[0][0], waiting[-1][0], name, offset, len(data))
                offset, waiting = offset + len(data), []
                return entry

            for batch in batches:
                entries = []
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    waiting.append(row)
                    if len(waiting) == block_lines:
                        entries.append(block())
                yield _table(entries, DIRECTORY)
            if waiting:
                yield _table([block()], DIRECTORY)

    order = ["url_key", "archive", "offset"]  # ties are ordered too, so that a common URL can span files
    return stored(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select(*[c.split()[0] for c in CAPTURES.split(", ")]).mapInArrow(write, DIRECTORY), "index-directory")


def find_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Captures of every ``url_key`` of ``keys``, read from the index blocks that can hold it.

    The few index files are told apart by their key ranges, one row a file. Inside a
    file, each key finds its blocks by binary search in the file's part of the directory.
    """
    files = stored(directory.groupBy("index_file").agg(
        F.min("first_key").alias("low"), F.max("last_key").alias("high"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "first_key", "last_key"))).alias("blocks")), "index-files")
    ranges = sorted((r.low, r.high, r.index_file) for r in files.select("low", "high", "index_file").collect())
    lows, highs = [r[0] for r in ranges], [r[1] for r in ranges]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(key, ranges[i][2]) for key in batch.column(0).to_pylist()
                   for i in range(bisect.bisect_left(highs, key), bisect.bisect_right(lows, key))]
            yield _table(out, "url_key string, index_file string")

    def read(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: set[str] = set()
        places: dict[int, tuple] = {}
        for batch in tables:
            wanted.update(k for k in batch.column("url_key").to_pylist() if k is not None)
            for blocks in batch.column("blocks").to_pylist():
                places.update((b["offset"], b) for b in blocks or [])
        blocks = [places[o] for o in sorted(places)]
        first, last = [b["first_key"] for b in blocks], [b["last_key"] for b in blocks]
        hit = {i for k in wanted for i in range(bisect.bisect_left(last, k), bisect.bisect_right(first, k))}
        system, inner = _open_folder(folder)
        with system.open_input_file(f"{inner}/{key[0].as_py()}") as file:
            for i in sorted(hit):
                lines = zlib.decompress(file.read_at(blocks[i]["length"], blocks[i]["offset"]), 31).decode().split("\n")[:-1]
                found = [(k, json.loads(x)) for k, x in (line.split(" ", 1) for line in lines) if k in wanted]
                yield _table([(k, x["id"], x["digest"], x["filename"], x["offset"], x["length"]) for k, x in found], CAPTURES)

    routed = keys.select("url_key").distinct().mapInArrow(route, "url_key string, index_file string")
    parts = routed.withColumn("blocks", F.lit(None).cast(files.schema["blocks"].dataType)).unionByName(
        files.select(F.lit(None).cast("string").alias("url_key"), "index_file", "blocks"))
    return parts.groupBy("index_file").applyInArrow(read, CAPTURES)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``captures`` by range reads, checked against their digests.

    With ``payloads`` false, payloads are read and checked but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _open_folder(folder)
        name, file = None, None
        for batch in batches:
            out = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    if file:
                        file.close()
                    name, file = archive, system.open_input_file(f"{inner}/{archive}")
                row = parse_record(file.read_at(length, offset))
                out.append(row if payloads else (*row[:-1], None))
            yield _table(out, RECORDS)
        if file:
            file.close()

    placed = captures.select("archive", "offset", "length")
    # the rows are small; what counts is how much they make a task read
    tasks = -(-(placed.agg(F.sum("length")).first()[0] or 1) // READ_BYTES)
    return placed.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages``, index the captures, then look every page up and read it back.

    ``folder`` (by default a new one in the shared checkpoint folder) keeps the archives.
    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` a page.
    """
    folder = folder or work_path(pages.sparkSession, "archives")
    captures = write_archives(pages, folder)
    directory = write_index(captures, folder)
    found = stored(find_captures(captures, directory, folder), "found-captures")
    return read_records(found, folder, payloads=False).drop("url", "payload")
