"""Web pages as WARC files: written in shards by id, with equal payloads stored once, and read back.

The same pages always give the same files, byte for byte, however many machines write them.
Tasks write under temporary names. Only files that a finished task reports get their final
name, and only files that the manifest lists count; a lost or repeated task leaves no trace.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import block_starts, checkpoint_folder, join_groups, range_of, stored, table, whole_text

#: Records in a shard at least, and the most shards that are made of a table.
SHARD, SHARDS = 2048, 10_000

#: Compressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 1 << 30

#: Payload bytes that a reading task hands on at a time, about.
TOGETHER = 1 << 24

#: Pages carry no time of their own; records name this one unless told otherwise.
DATE = "1970-01-01T00:00:00Z"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMED = "urn:x-page:"
LINE = "\r\n"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, name: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{field}: {value}{LINE}" for field, value in head.items())
    return gzip.compress(f"WARC/1.1{LINE}{lines}{LINE}".encode() + block + 2 * LINE.encode(), 6, mtime=0)


def page_record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the record ``refers_to`` with the HTTP head alone."""
    # Control characters in a URL could begin a header line of their own.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url) if url else NAMED + name
    fields = {"WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}", "Content-Type": "application/http; msgtype=response"}
    head = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {len(payload)}{LINE}{LINE}".encode()
    if refers_to is None:
        return record("response", NAMED + name, date, fields, head + payload)
    return record("revisit", NAMED + name, date, {"WARC-Refers-To": f"<{NAMED}{refers_to}>", "WARC-Profile": PROFILE, **fields}, head)


class Files:
    """The files of one shard, each begun under a temporary name when the one before is full."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self.system, self.folder = FileSystem.from_uri(folder)
        self.shard, self.limit, self.date = shard, file_bytes, date
        self.number, self.attempt, self.open = 0, uuid.uuid4().hex, None

    def _begin(self) -> None:
        self.name = f"pages-{self.shard:05d}-{self.number:05d}.warc.gz"
        self.number += 1
        self.temporary = f"{self.name}.{self.attempt}"
        self.open = self.system.open_output_stream(posixpath.join(self.folder, self.temporary), compression=None)
        self.records, self.size, self.sum = 0, 0, hashlib.sha256()
        about = f"format: WARC File Format 1.1{LINE}".encode()
        fields = {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
        self._write(record("warcinfo", f"urn:x-file:{self.name}", self.date, fields, about))

    def _write(self, data: bytes) -> None:
        self.open.write(data)
        self.sum.update(data)
        self.size += len(data)

    def add(self, data: bytes) -> Iterator[tuple]:
        """Write a record; yields the file's manifest entry if this filled it."""
        if self.open is None:
            self._begin()
        self._write(data)
        self.records += 1
        if self.size >= self.limit:
            yield self.finish()

    def finish(self) -> tuple:
        self.open.close()
        self.open = None
        return self.name, self.temporary, self.records, self.size, self.sum.hexdigest()


ENTRY = ["file", "temporary", "records", "bytes", "sha256"]


def _write(frames: Iterator[pd.DataFrame], folder: str, file_bytes: int, date: str) -> Iterator[pd.DataFrame]:
    """Write sorted rows: per id first its ``mark`` rows, which name equal payloads to refer to, then its pages."""
    files, at, done = None, None, []
    for frame in frames:
        for row in frame.itertuples(index=False):
            if files is None or files.shard != row.shard:
                done += [files.finish()] if files and files.open else []
                files, at = Files(folder, row.shard, file_bytes, date), None
            if row.name != at:
                at, first, seen, written = row.name, {}, set(), 0
            if row.mark:
                first[row.mark] = row.first
                continue
            payload = row.payload.encode()
            refers_to = None
            if first and (sha := hashlib.sha256(payload).hexdigest()) in first:
                if first[sha] != row.name or sha in seen:
                    refers_to = quote(first[sha], safe="")
                seen.add(sha)
            written += 1
            name = quote(row.name, safe="") + (f";{written}" if written > 1 else "")
            done += files.add(page_record(name, row.url, payload, refers_to, date))
        if done:
            yield pd.DataFrame(done, columns=ENTRY)
            done = []
    if files and files.open:
        yield pd.DataFrame([files.finish()], columns=ENTRY)


def _commit(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Give files their final names. A repeated task finds them renamed."""
    system, base = FileSystem.from_uri(folder)
    for frame in frames:
        for name, temporary in zip(frame["file"], frame["temporary"], strict=True):
            source, target = posixpath.join(base, temporary), posixpath.join(base, name)
            if system.get_file_info(source).type == FileType.File:
                system.move(source, target)
            elif system.get_file_info(target).type != FileType.File:
                raise FileNotFoundError(source)
        yield frame.drop(columns="temporary")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
    shard: int = SHARD,
    file_bytes: int = FILE_BYTES,
    date: str = DATE,
) -> None:
    """Write a record for each of ``pages`` to WARC files in the new ``folder``, and a manifest of them.

    Of pages whose payloads are equal, and at least ``least_bytes`` long, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that refer to it. Shorter
    payloads are always written out. Records stand in the order of their ids, and a file is
    closed once its compressed size reaches ``file_bytes``. Null payloads count as empty, a null
    URL gives way to a name made of the id. Rows that repeat an id have records of their own; a
    null id is written as an empty name, comes first and is referred to only by other null
    ids. An empty table gives an empty manifest. Other columns are not read.

    ``folder`` is on a file system that pyarrow can open: a shared mount, HDFS or an object store.
    """
    system, base = FileSystem.from_uri(folder)
    if system.get_file_info(base).type != FileType.NotFound:
        raise FileExistsError(folder)
    system.create_dir(base, recursive=True)

    payload = whole_text(payload_column)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    prints = stored(rows.select("id", F.when(long_enough, F.sha2("payload", 256)).alias("mark")))
    groups = prints.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    marks = join_groups(prints.where("mark IS NOT NULL"), stored(groups.where("copies > 1")), "mark", "copies").where("copies > 1")

    # Every so many records by id a shard begins; these ids are few, whatever the size of the table.
    starts = [start for start in block_starts(prints, shard, SHARDS) if start is not None]

    text = F.coalesce(F.col("id").cast("string"), F.lit(""))
    first = F.coalesce(F.col("first").cast("string"), F.lit(""))
    none = F.lit(None).cast("string")
    pieces = rows.select("id", text.alias("name"), "url", "payload", none.alias("mark"), none.alias("first")).unionByName(
        marks.select("id", text.alias("name"), none.alias("url"), none.alias("payload"), "mark", first.alias("first")).distinct()
    )
    placed = pieces.withColumn("shard", range_of(F.col("id"), F.lit(starts), len(starts)) if starts else F.lit(0))
    ordered = placed.repartitionById(max(len(starts), 1), F.col("shard")).sortWithinPartitions("shard", "id", F.col("mark").desc(), "url", "payload")
    entry = "file string, temporary string, records long, bytes long, sha256 string"
    # Stored, so that no later step writes the files again.
    written = stored(ordered.drop("id").mapInPandas(lambda frames: _write(frames, folder, file_bytes, date), entry))
    listed = written.mapInPandas(lambda frames: _commit(frames, folder), "file string, records long, bytes long, sha256 string")
    listed.write.parquet(f"{folder}/manifest")


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an uncompressed WARC stream."""
    while stream.readline():
        fields = {}
        while line := stream.readline().decode().rstrip(LINE):
            name, value = line.split(": ", 1)
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(2 * len(LINE))


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row. The payload of a response must have the digest that its header names."""
    head, payload = block.split(2 * LINE.encode(), 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    name, first = (unquote(fields.get(f, "").strip("<>").removeprefix(NAMED).split(";")[0]) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return name, fields["WARC-Target-URI"], fields["WARC-Type"], size, digest, first if revisit else None, None if revisit else payload


PAGE = ["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of the files that the manifest in ``folder`` lists.

    Returns ``id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``
    (ids as text) and ``payload``, which is null for revisits, and for all if ``payloads`` is false.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = FileSystem.from_uri(folder)
        for frame in frames:
            for name in frame["file"]:
                out, held = [], 0
                with system.open_input_stream(posixpath.join(base, name), compression=None) as raw:
                    for fields, block in records_of(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        page = _page(fields, block)
                        out.append(page if payloads else (*page[:-1], None))
                        held += len(block)
                        if held > TOGETHER:
                            yield pd.DataFrame(out, columns=PAGE)
                            out, held = [], 0
                yield pd.DataFrame(out, columns=PAGE)

    listed = spark.read.parquet(f"{folder}/manifest").select("file")
    schema = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return listed.repartition(max(listed.count(), 1)).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the checkpoint folder, and list the records that are read back."""
    pages = table(spark, folder, "pages")
    archives = f"{checkpoint_folder(spark)}/archives-{uuid.uuid4()}"
    write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives, payloads=False).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
