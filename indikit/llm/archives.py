"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed records, each a gzip member of its own, so one record can be read
without the rest of its file. A page whose payload an earlier page has becomes a revisit record that
refers to it. The index sorts captures by their reversed host and path, packs a few thousand lines into each
compressed block, and keeps the first key of every block as a sparse directory. A lookup finds the block
in the directory and the line in the block by binary search, then reads the record's range of bytes.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.session import read_table, scratch_dir

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 3_000
#: Parts into which the directory is cut at most; their first keys are sent to every task.
PARTS = 16_384
CAPTURE = "key string, file string, start long, length long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder) if ":/" in folder else f"file://{folder}")


def capture_key(url: str | None, page_id: int | None) -> str:
    """Reversed host, path and query, then the page: ``org,example,www)/path 17``; pages of one host lie together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL by the standard: kept as it is
        return f"{url} {page_id}"
    return f"{host}){parts.path}{'?' * bool(parts.query)}{parts.query} {page_id}"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url:
        head.append(f"WARC-Target-URI: {re.sub(r'[\r\n]', '', url)}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, headers of the page, and the payload."""
    fields = lambda part: dict(x.split(": ", 1) for x in part.decode().split("\r\n")[1:] if ": " in x)
    head, _, rest = data.partition(b"\r\n\r\n")
    head = fields(head)
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    return head, fields(http), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page under ``folder``, a new one, and the index of all captures.

    Of pages with equal payloads of at least ``least_bytes``, that of smallest id is stored and the
    others revisit it. A null payload counts as an empty one, a null URL as one without host.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(html_col, F.lit("")), "utf-8")
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    told = pages.join(shared, "digest", "left").select("id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/archives")
        store.create_dir(path, recursive=True)
        out = None
        try:
            for batch in batches:
                rows = []
                for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        # A task that is run again writes files of its own; only rows that it returns are indexed.
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    page_id, url, payload, digest, refers_to = row
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    member = zlib.compressobj(4, wbits=31)
                    data = member.compress(record(page_id, url, payload, digest, refers_to)) + member.flush()
                    rows.append((capture_key(url, page_id), name, out.tell(), len(data)))
                    out.write(data)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["key", "file", "start", "length"])
        finally:
            if out is not None:
                out.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines of a sorted part to compressed blocks."""
        held: list[tuple] = []

        def block(lines: list[tuple]) -> pa.RecordBatch:
            text = "\n".join(map(json.dumps, lines)).encode()
            return pa.RecordBatch.from_arrays([pa.array([lines[0][0]]), pa.array([len(lines)], pa.int32()), pa.array([zlib.compress(text)], pa.binary())], names=["first", "lines", "block"])

        for batch in batches:
            held += zip(*(x.to_pylist() for x in batch.columns), strict=True)
            # Lines of equal keys stay in one block.
            while end := next((k for k in range(BLOCK_LINES, len(held)) if held[k][0] != held[k - 1][0]), 0):
                yield block(held[:end])
                held = held[end:]
        if held:
            yield block(held)

    told.mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(CAPTURE).parquet(f"{folder}/captures")
    captures.orderBy("key").mapInArrow(pack, "first string, lines int, block binary").write.parquet(f"{folder}/index")


def look_up(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The captures (``key``, ``file``, ``start``, ``length``) of a table of ``key``."""
    index = spark.read.schema("first string, lines int, block binary").parquet(f"{folder}/index")
    blocks = index.count()
    # Parts of the directory begin at the first keys of some blocks, chosen by hash.
    chosen = F.pmod(F.xxhash64("first"), F.lit(max(1, 2 * blocks // PARTS))) == 0
    starts = sorted((x[0] for x in index.select("first").filter(chosen).distinct().collect()), key=str.encode)
    starts = spark.sparkContext.broadcast([x.encode() for x in starts])

    def place(name: str):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [bisect.bisect_right(starts.value, x.encode()) for x in batch[name].to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int64())], names=[*batch.schema.names, "part"])

        return send

    def find(directory: pa.Table, wanted: pa.Table) -> pa.Table:
        directory = sorted(zip(map(str.encode, directory["first"].to_pylist()), directory["block"].to_pylist(), strict=True))
        firsts, found, lines, at = [x[0] for x in directory], [], [], -1
        for key in sorted(set(map(str.encode, wanted["key"].to_pylist()))):
            k = bisect.bisect_right(firsts, key) - 1
            if k < 0:
                continue
            if k != at:
                lines, at = [json.loads(x) for x in zlib.decompress(directory[k][1]).split(b"\n")], k
            start = bisect.bisect_left(lines, key, key=lambda x: x[0].encode())
            while start < len(lines) and lines[start][0].encode() == key:
                found.append(lines[start])
                start += 1
        columns = list(zip(*found, strict=True)) or [[]] * 4
        return pa.table({"key": pa.array(columns[0], pa.string()), "file": pa.array(columns[1], pa.string()), "start": pa.array(columns[2], pa.int64()), "length": pa.array(columns[3], pa.int64())})

    directory = index.select("first", "block").mapInArrow(place("first"), "first string, block binary, part long")
    wanted = keys.select("key").filter("key is not null").mapInArrow(place("key"), "key string, part long")
    return directory.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(find, CAPTURE)


def read_records(captures: DataFrame, folder: str, with_html: bool = False) -> DataFrame:
    """Read the records of captures back, each by its range of bytes, and describe the payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/archives")
        name = source = None
        for batch in batches:
            rows = []
            for file, start, length in zip(*(batch[x].to_pylist() for x in ("file", "start", "length")), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                head, http, payload = parse_record(zlib.decompress(source.read_at(length, start), wbits=31))
                number = lambda field, head=head: None if head.get(field, "<urn:page:None>") == "<urn:page:None>" else int(head[field][10:-1])
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file}: the record at byte {start} does not have the payload that it states")
                rows.append((number("WARC-Record-ID"), int(http["Content-Length"]), digest, head["WARC-Type"], number("WARC-Refers-To"), *[payload.decode()] * with_html))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["html"] * with_html]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", html string" * with_html
    return captures.repartition("file", F.floor(F.col("start") / (8 << 20))).sortWithinPartitions("file", "start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look each one up in the index and read its record back."""
    pages, folder = read_table(spark, tables_dir, "pages"), scratch_dir(spark, "warc")
    write_archives(pages, folder)
    keys = spark.read.schema(CAPTURE).parquet(f"{folder}/captures").select("key")
    return read_records(look_up(spark, folder, keys), folder)
