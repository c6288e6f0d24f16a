"""Web archives (WARC): written with each payload once, and read in byte ranges.

An archive is a row of gzip members, one for each record. Nothing tells where
they begin, so a plain reader starts at the front. Here a task takes a range of
bytes, looks for the mark of a gzip member, and decodes what follows it: only a
whole member that holds a record counts. A record belongs to the range in which
it starts, however far it reaches, so every record is read once.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import keep
from homelake.session import new_work_path
from homelake.sources.tables import read_table

GZIP_MARK = b"\x1f\x8b\x08"
RANGE_BYTES = 32_000_000
MOST_FILE_BYTES = 1_000_000_000
MOST_BATCH_BYTES = 8_000_000
READ_BYTES = 1_000_000
ROW_URN = "urn:row:"
RECORD_SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, http_length long, payload binary"


def _record(row: dict, written: str) -> bytes:
    """One record: the page as an HTTP response, or a reference to an equal one."""
    first = row["first"]
    again = first is not None and row["id"] != first
    uri = [f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}"] if row["url"] is not None else []
    refers = [f"WARC-Refers-To: <{ROW_URN}{quote(first)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if again else []
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if again else http + row["payload"]
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <{ROW_URN}{quote(row['id'] or '')}>", f"WARC-Date: {written}",
        *uri, *refers, f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least_shared: int = 100) -> DataFrame:
    """Write a record for every row of ``pages`` to new archives in ``folder``;
    returns their ``path`` and ``length``.

    Of equal payloads of ``least_shared`` bytes or more, the row with the
    smallest id holds the payload and the others refer to it. A null body is an
    empty payload, a null URL is left out. Ids become part of record ids, null
    as an empty one; rows that share the smallest id of a payload all hold it,
    and so do rows with a null id. Other columns are ignored. An empty table
    gives no archives.

    ``folder`` is a path that all executors reach and Arrow's file systems know.
    Each attempt of a task writes files of its own, and only those of tasks that
    ended well are returned.
    """
    payload = F.encode(F.coalesce(body_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.filter(F.octet_length("payload") >= least_shared).filter("id IS NOT NULL")
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"))
    named = rows.join(firsts, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.when(F.col("id").isNotNull(), F.col("first").cast("string")).alias("first")
    )
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(folder)
        files.create_dir(top, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{top}/{name}", compression=None)
                record = _record(batch.slice(at, 1).to_pylist()[0], written)
                out.write(record)
                size += len(record)
                if size >= MOST_FILE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "length": size}])
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "length": size}])

    return keep(named.mapInArrow(write, "path string, length long"), "archive-files")


def _unpacked(file: pa.NativeFile, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, if it is
    whole and begins as a record does."""
    file.seek(start)
    unpacker, parts, taken = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpacker.eof:
            packed = file.read(READ_BYTES if parts else 16_384)
            if not packed:
                return None
            taken += len(packed)
            parts.append(unpacker.decompress(packed))
            if not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), start + taken - len(unpacker.unused_data)


def _next_mark(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Where the next mark of a gzip member begins, from ``start`` to before ``stop``."""
    while start < stop:
        file.seek(start)
        seen = file.read(min(READ_BYTES, stop - start + len(GZIP_MARK) - 1))
        found = seen.find(GZIP_MARK)
        if found >= 0:
            return start + found if start + found < stop else None
        start += max(1, len(seen) - len(GZIP_MARK) + 1)
    return None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(content: bytes) -> dict:
    """The columns of ``RECORD_SCHEMA`` for one record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = fields.get("content-length", "")
    payload, length = rest[: int(size) if size.isdigit() else None], None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        said = _fields(http).get("content-length", "")
        length = int(said) if said.isdigit() else None
    kind = fields.get("warc-type")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest"),
        "http_length": length,
        "payload": None if kind == "revisit" else payload,
    }


def records_in(file: pa.NativeFile, start: int, stop: int, size: int) -> Iterator[dict]:
    """The records that start in the given range of bytes of an archive.

    A member that no other follows, short of the end of the file, is not taken:
    it is an archive that a payload holds, met from within.
    """
    at = start
    while (at := _next_mark(file, at, stop)) is not None:
        member = _unpacked(file, at)
        if member is not None:
            content, end = member
            file.seek(end)
            if end == size or file.read(len(GZIP_MARK)) == GZIP_MARK:
                yield _parsed(content)
                at = end
                continue
        at += 1


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in ``files`` (``path``, ``length``),
    as ``RECORD_SCHEMA`` has it.

    ``payload`` is the body of an HTTP message, else the whole block; null for a
    record that refers to another. ``http_length`` is the length that the HTTP
    header tells. A damaged record is passed over. ``path`` and ``length`` of
    archives from elsewhere come from Spark's ``binaryFile`` source.
    """
    ranges = files.filter("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    tasks = ranges.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = {"long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(field.split()[0], kinds.get(field.split()[1], pa.string())) for field in RECORD_SCHEMA.split(", ")])
        found, held = [], 0
        for part in (row for batch in batches for row in batch.to_pylist()):
            source, path = FileSystem.from_uri(part["path"])
            with source.open_input_file(path) as file:
                for record in records_in(file, part["start"], min(part["start"] + range_bytes, part["length"]), part["length"]):
                    found.append(record)
                    held += len(record["payload"] or b"")
                    if held >= MOST_BATCH_BYTES or len(found) >= 10_000:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page as its archive record tells it, after a round trip."""
    pages = read_table(spark, tables_dir, "pages")
    records = read_archives(write_archives(pages, new_work_path(spark, "archives")))
    row_id = F.substring_index(F.col("record_id"), ":", -1).cast(pages.schema["page_id"].dataType)
    told = F.substring_index("payload_digest", ":", -1)
    return records.select(
        row_id.alias("page_id"),
        F.coalesce(F.octet_length("payload"), "http_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), told).alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast(pages.schema["page_id"].dataType).alias("refers_to"),
        "target_uri",
    )
