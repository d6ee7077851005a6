"""Web archives (WARC files) of crawled pages with a two-level capture index.

Every task writes one archive of separately compressed records.  The index lists all
captures sorted by reversed-host address key, in compressed blocks; a sparse directory
has one row per block.  A lookup searches the directory and then one block by bisection,
and reads only the byte ranges of the records it wants.

Archives and index files go through the Arrow filesystem that fits the folder's scheme.
A file counts only when the written tables name it, so files left by a lost task are ignored.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.llm.url_rules import reversed_host, url_host, url_path
from herbarium.session import new_workspace

BLOCK_LINES = 1000
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload string"


class PageArchive(NamedTuple):
    """Where an archive lies: its folder, with the tables ``captures`` and ``directory`` inside."""

    spark: SparkSession
    folder: str

    def directory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/directory")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/[^/]", path):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def address_key(url: Column) -> Column:
    """Sort key of an address: reversed host labels, then the path."""
    return F.concat(reversed_host(url_host(url)), F.lit(" "), url_path(url))


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """The fields of one record, as RECORD lists them."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": url if url is None else re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "refers_to": number("WARC-Refers-To"),
        "payload": payload.decode() if fields["WARC-Type"] == "response" else None,
    }


def write_page_archive(pages: DataFrame, folder: str | None = None, least_payload: int = 0) -> PageArchive:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``.

    Of records with equal payloads of at least ``least_payload`` bytes, the one with the
    largest page_id is stored whole and the others refer to it; rows that repeat that
    page_id and payload are stored whole too.  NULL html is an empty payload; a NULL page_id
    never stands for a group that has another id.  Without ``folder`` the archive goes to a new folder
    under the shared checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or new_workspace(spark, "page-archive")
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    originals = (
        rows.where(F.octet_length("html") >= least_payload)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("records"))
        .where("records > 1 AND original IS NOT NULL")
        .select("digest", "original")
    )
    whole = F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original"))
    records = rows.join(originals, "digest", "left").select(
        address_key(F.col("url")).alias("key"),
        "page_id",
        "url",
        "digest",
        F.octet_length("html").alias("size"),
        F.when(whole, F.col("html")).otherwise("").alias("html"),
        F.when(~whole, F.col("original")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        store.create_dir(f"{top}/archives")
        name, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                offsets, lengths = [], []
                for row in batch.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    record = _record(row["page_id"], row["url"], row["html"].encode(), row["size"], digest, row["refers_to"])
                    packed = gzip.compress(record, 6, mtime=0)
                    out.write(packed)
                    offsets.append(offset)
                    lengths.append(len(packed))
                    offset += len(packed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("page_id"), pa.array([name] * len(batch)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["key", "page_id", "archive", "offset", "length"],
                )

    schema = "key string, page_id long, archive string, offset long, length long"
    records.mapInArrow(write, schema).write.parquet(f"{folder}/captures")
    _write_index(spark.read.schema(schema).parquet(f"{folder}/captures"), folder)
    return PageArchive(spark, folder)


def _write_index(captures: DataFrame, folder: str) -> None:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        store.create_dir(f"{top}/index")
        name, offset, waiting = f"index/{uuid.uuid4().hex}.gz", 0, []
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:

            def block(lines: list[dict]) -> pa.RecordBatch:
                nonlocal offset
                packed = gzip.compress("\n".join(json.dumps([x["key"], x["archive"], x["offset"], x["length"]]) for x in lines).encode(), 6, mtime=0)
                out.write(packed)
                offset += len(packed)
                row = {"first_key": lines[0]["key"], "last_key": lines[-1]["key"], "file": name, "offset": offset - len(packed), "length": len(packed)}
                return pa.RecordBatch.from_pylist([row])

            for batch in batches:
                waiting += batch.to_pylist()
                while len(waiting) >= BLOCK_LINES:
                    yield block(waiting[:BLOCK_LINES])
                    waiting = waiting[BLOCK_LINES:]
            if waiting:
                yield block(waiting)

    ordered = captures.repartitionByRange("key", "page_id", "archive", "offset").sortWithinPartitions("key", "page_id", "archive", "offset")
    ordered.mapInArrow(write, "first_key string, last_key string, file string, offset long, length long").write.parquet(f"{folder}/directory")


def _read(archive: PageArchive, blocks: DataFrame, keys: list[str] | None) -> DataFrame:
    """Records behind index blocks: all of them, or those with one of the sorted ``keys``."""
    folder = archive.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        empty = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{top}/{row['file']}") as index:
                    lines = [json.loads(x) for x in gzip.decompress(index.read_at(row["length"], row["offset"])).decode().split("\n")]
                if keys is not None:
                    wanted = keys[bisect_left(keys, row["first_key"]) : bisect_right(keys, row["last_key"])]
                    listed = [x[0] for x in lines]
                    lines = [x for key in wanted for x in lines[bisect_left(listed, key) : bisect_right(listed, key)]]
                out, size = [], 0
                for name in sorted({x[1] for x in lines}):
                    with store.open_input_file(f"{top}/{name}") as records:
                        for _, _, offset, length in sorted((x for x in lines if x[1] == name), key=lambda x: x[2]):
                            out.append(_parsed(gzip.decompress(records.read_at(length, offset))))
                            size += out[-1]["payload_bytes"]
                            if size > 8 << 20:
                                yield pa.RecordBatch.from_pylist(out, empty)
                                out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, empty)

    return blocks.mapInArrow(read, RECORD)


def read_page_archive(archive: PageArchive) -> DataFrame:
    """Every record of the archive, found through its index entry; revisits have a NULL payload."""
    # A fixed number of tasks: the directory is tiny, and Spark would otherwise merge it into one.
    tasks = int(archive.spark.conf.get("spark.sql.shuffle.partitions"))
    return _read(archive, archive.directory().repartition(tasks, "file", "offset"), None)


def find_captures(archive: PageArchive, urls: list[str]) -> DataFrame:
    """The records captured at the given addresses; opens only the blocks that can hold them."""
    if not urls:
        return _read(archive, archive.directory().limit(0), [])
    spark = archive.spark
    asked = spark.createDataFrame([(u,) for u in urls], "url string").select(address_key(F.col("url")).alias("key"))
    keys = sorted({row.key for row in asked.collect()})
    covers = F.exists(F.lit(keys), lambda key: (F.col("first_key") <= key) & (key <= F.col("last_key")))
    found = _read(archive, archive.directory().where(covers), keys)
    return found.where(F.col("url").isin(*urls))
