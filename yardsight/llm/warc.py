"""Web archives with a two-level capture index.

Pages become WARC records, compressed one by one, in archive files.  Equal payloads are
stored once: the other records revisit the one that holds the payload.

The index is sorted by a url key with the host reversed, so that the captures of a site
lie together.  A shard file holds its captures in compressed blocks, followed by a sparse
directory with the first key of each block.  A lookup bisects the shards, then the
directory, and reads one block and the bytes of one record.

Tasks write files of their own to the shared folder.  Only files named by a task that
finished are listed, so a task that is lost and runs again does no harm.  Paths may
be anything ``pyarrow.fs`` can open, such as file, hdfs, s3 or gs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 128 << 20
BLOCK_CAPTURES = 500
LEAST_REVISITED_BYTES = 1000
CAPTURED_AT = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"

CAPTURE = "key string, page_id long, archive string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    store, inner = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return store, inner


def url_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for http://www.example.com/path?query#part."""
    rest = (url or "").partition("#")[0]
    rest = rest.partition("://")[2] or rest
    host, path = re.match(r"(?s)([^/?]*)(.*)", rest).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + (path or "/")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC record.  ``size`` and the hex ``digest`` are those of the full payload."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{RECORD_ID}{name}>",
            "WARC-Date": CAPTURED_AT,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if url is not None:
        # Control characters and spaces would break the header line.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload."""
    def headers(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode("utf-8", "surrogatepass").split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def gzipped(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _new_file(folder: str, ending: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def write_archives(pages: DataFrame, at: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Writes the pages as archives and their index under ``at``, a new folder that all executors share.

    Of payloads that are equal and long enough, the page with the largest id keeps its
    payload and the others revisit it.  A null payload counts as empty.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    full = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("html"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"))
    full.where(F.col("size") >= LEAST_REVISITED_BYTES).select("page_id", "digest").write.parquet(f"{at}/digests")
    digests = spark.read.parquet(f"{at}/digests")
    kept = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "refers_to"))
    revisits = digests.join(kept, "digest").where("page_id <> refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{at}/archives")
        store.create_dir(folder, recursive=True)
        out, offset, found = None, 0, []
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                page_id, url, html, digest, size, refers_to = (x.as_py() for x in row)
                if out is None:
                    path = _new_file(folder, ".warc.gz")
                    out, offset = store.open_output_stream(path, compression=None), 0
                data = gzipped(record_bytes(page_id, url, html.encode("utf-8", "surrogatepass"), size, digest,
                                            refers_to))
                out.write(data)
                found.append((url_key(url), page_id, path.rpartition("/")[2], offset, len(data)))
                offset += len(data)
                if offset >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if found:
                yield _captures(found)
                found = []
        if out is not None:
            out.close()

    captures = (full.join(revisits, ["page_id", "digest"], "left")
                .select("page_id", "url", "html", "digest", "size", "refers_to").mapInArrow(write, CAPTURE))
    captures.write.parquet(f"{at}/captures")
    write_index(spark.read.parquet(f"{at}/captures"), at)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=[field.split()[0] for field in CAPTURE.split(", ")])


def write_index(captures: DataFrame, at: str) -> None:
    """Sorts captures into shard files and lists the shards in the table ``at``/shards."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        first = next(rows, None)
        if first is None:
            return
        store, folder = open_store(f"{at}/index")
        store.create_dir(folder, recursive=True)
        path, directory, offset, block = _new_file(folder, ".idx"), [], 0, []
        with store.open_output_stream(path, compression=None) as out:
            def flush() -> int:
                data = zlib.compress("\n".join(map(json.dumps, block)).encode())
                directory.append((block[0][0], offset, len(data)))
                out.write(data)
                block.clear()
                return offset + len(data)

            for row in chain([first], rows):
                block.append(row)
                if len(block) == BLOCK_CAPTURES:
                    offset = flush()
            if block:
                offset = flush()
            listed = zlib.compress(json.dumps(directory).encode())
            out.write(listed + len(listed).to_bytes(8, "little"))
        yield pa.RecordBatch.from_arrays([pa.array([first[0]]), pa.array([path.rpartition("/")[2]])],
                                         names=["first_key", "shard"])

    order = ["key", "page_id", "archive", "offset"]
    (captures.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "first_key string, shard string").write.parquet(f"{at}/shards"))


def _directory(shard: pa.NativeFile) -> list[tuple[str, int, int]]:
    size = shard.size()
    length = int.from_bytes(shard.read_at(8, size - 8), "little")
    return json.loads(zlib.decompress(shard.read_at(length, size - 8 - length)))


def _block(shard: pa.NativeFile, offset: int, length: int) -> list[tuple]:
    return [tuple(json.loads(line)) for line in zlib.decompress(shard.read_at(length, offset)).decode().split("\n")]


class ArchiveIndex:
    """Looks up single urls in archives written under ``at``."""

    def __init__(self, spark: SparkSession, at: str):
        # One row per shard, of which there are as many as tasks that sorted the captures.
        rows = sorted((r.first_key, r.shard) for r in spark.read.parquet(f"{at}/shards").collect())
        self.first_keys, self.shards = [r[0] for r in rows], [r[1] for r in rows]
        self.store, self.folder = open_store(at)

    def captures(self, url: str) -> Iterator[tuple]:
        """Captures of the url: key, page_id, archive, offset, length."""
        key = url_key(url)
        # Captures of one key may begin in the shard or block before the one it leads.
        for n in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            with self.store.open_input_file(f"{self.folder}/index/{self.shards[n]}") as shard:
                directory = _directory(shard)
                keys = [entry[0] for entry in directory]
                for _, offset, length in directory[max(0, bisect_left(keys, key) - 1):bisect_right(keys, key)]:
                    yield from (c for c in _block(shard, offset, length) if c[0] == key)

    def records(self, url: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        for _, _, archive, offset, length in self.captures(url):
            with self.store.open_input_file(f"{self.folder}/archives/{archive}") as file:
                yield parse_record(zlib.decompress(file.read_at(length, offset), 31))


def read_archives(spark: SparkSession, at: str) -> DataFrame:
    """One row per record that the index lists, with what its headers and payload say.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are those of the full payload,
    for revisits too; ``refers_to`` is the page that a revisit points to.
    """
    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{at}/index")
        for name in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            with store.open_input_file(f"{folder}/{name}") as shard:
                for _, offset, length in _directory(shard):
                    yield _captures(_block(shard, offset, length))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{at}/archives")
        file, name = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    file, name = store.open_input_file(f"{folder}/{archive}"), archive
                rows.append(_summary(*parse_record(zlib.decompress(file.read_at(length, offset), 31))))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[field.split()[0] for field in RECORD.split(", ")])

    # Tasks are sized by the bytes they read, not by the short rows that say where these are.
    stored = spark.read.parquet(f"{at}/captures").agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored // ARCHIVE_BYTES))
    shards = spark.read.parquet(f"{at}/shards").select("shard")
    places = (shards.repartition("shard").mapInArrow(list_captures, CAPTURE).select("archive", "offset", "length"))
    return (places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, RECORD))


def _summary(warc: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    def page(header: str) -> int | None:
        name = warc[header][1 + len(RECORD_ID):-1] if header in warc else ""
        return int(name) if name else None

    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if warc["WARC-Type"] == "revisit":   # the payload is in the record it refers to
        size = int(http["Content-Length"])
    else:
        size, stated, digest = len(payload), digest, hashlib.sha1(payload).hexdigest()
        if digest != stated:
            raise ValueError(f"payload of {warc['WARC-Record-ID']} has digest {digest}, its header says {stated}")
    return page("WARC-Record-ID"), size, digest, warc["WARC-Type"], page("WARC-Refers-To")
