"""Indexed web archives (WARC 1.1) that support selective reads by byte range.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
payload digest. To read, filter or join the index like any table and pass it to `read_records`,
which sorts the byte ranges and coalesces nearby ones into a single request.

Tasks access the archives through PyArrow, so they can be on a mounted disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import lookup, shuffle_partitions, utf8
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.scratch import materialize, scratch_block

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20


class CorruptArchive(ValueError):
    """Raised when an archive record is malformed or does not match its index entry."""


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from batch.slice(start, 512).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 512 + len(row.get("payload") or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _escape_header_url(url: str | None) -> str | None:
    """Percent-encode spaces and control characters, which would break a WARC header."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _encode_record(page: Mapping, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its serialized WARC record."""
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    entry = {
        "page_id": page["page_id"],
        "url": _escape_header_url(page["url"]),
        "record_type": "revisit" if original else "response",
        "refers_to": original and original["page_id"],
        "digest": digest,
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": entry["url"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        entry,
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _decode_record(record: bytes) -> dict:
    """Parse a WARC record into metadata and payload. A revisit has a digest but no payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")

    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    is_revisit = headers.get("warc-type") == "revisit"
    header_digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": int(refers_to) if refers_to else None,
        "digest": header_digest if is_revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if is_revisit else payload,
    }


def _write_files(
    pages: Iterator[dict],
    output_dir: str,
    date: str,
    file_bytes: int,
    compression_level: int,
) -> Iterator[dict]:
    """Write a task's pages and yield index entries. Unique file names avoid collisions on retry."""
    filesystem, path = _resolve_filesystem(output_dir)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{name}", None, _BATCH_BYTES
        ) as stream:
            offset = 0
            for page in itertools.chain([first_page], pages):
                entry, record = _encode_record(page, date)
                length = stream.write(
                    zlib.compress(record, compression_level, _GZIP_WBITS)
                )
                yield {
                    **entry,
                    "file": f"{output_dir}/{name}",
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column with the id and URL of the page that each row duplicates."""
    digest = F.unhex(F.sha2("payload", 256))
    originals = materialize(
        pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .select(digest.alias("digest"), "page_id", "url")
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where("original.page_id < last")
        .drop("last")
    )
    joined = lookup(pages, broadcast_if_small(originals), {"digest": digest})
    return joined.withColumn(
        "original", F.expr("if(original.page_id < page_id, original, NULL)")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is a response, and the others are revisits that refer to it. Null html becomes an empty
    payload, a null URL or id is omitted from the record, and a page without an id is always a
    response. Duplicate rows each get a record of the same type. The index is committed last and
    references only files from successful task attempts, so a lost executor leaves at most an
    orphaned file.
    """
    spark = pages.sparkSession
    out_dir = f"{qualify_path(spark, path)}/archives"
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_files(
            _iter_rows(batches), out_dir, warc_date, file_bytes, compression_level
        )
        return _iter_batches(entries, _INDEX_SCHEMA)

    with scratch_block(spark):
        annotated = _with_revisit_targets(pages, min_revisit_bytes)
        annotated.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{path}/index"
        )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index from a directory written by `write_archives`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def _scan_file(file: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(path, None, _BATCH_BYTES) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(1 << 14):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            try:
                while not decompressor.eof:
                    if not (pending := pending or stream.read(1 << 14)):
                        raise ValueError("the file ends inside a record")
                    chunks.append(decompressor.decompress(pending))
                    length += len(pending) - len(decompressor.unused_data)
                    pending = decompressor.unused_data
                record = _decode_record(b"".join(chunks))
            except (zlib.error, ValueError) as error:
                raise CorruptArchive(f"{file} at {offset}: {error}") from error
            yield {
                **record,
                "payload": None,
                "file": file,
                "offset": offset,
                "length": length,
            }
            offset += length


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Build an index for existing `.warc.gz` files, streaming each file in a single task."""
    files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .select("path")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for row in _iter_rows(batches) for entry in _scan_file(row["path"])
        )
        return _iter_batches(entries, _INDEX_SCHEMA)

    return files.mapInArrow(scan, from_arrow_schema(_INDEX_SCHEMA))


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index entries into read requests. Entries must be sorted by offset."""
    group, group_end, group_bytes = [], 0, 0
    for entry in entries:
        start = entry["offset"]
        stop = entry["offset"] + entry["length"]
        if group and (
            start - group_end > max_gap
            or max(stop - group[0]["offset"], group_bytes) > max_read
        ):
            yield group
            group, group_bytes = [], 0
        group.append(entry)
        group_end = stop
        group_bytes = group_bytes + entry["length"]
    if group:
        yield group


def _decode_and_verify_record(gzip_member: bytes, entry: Mapping) -> dict:
    try:
        record = _decode_record(zlib.decompress(gzip_member, _GZIP_WBITS))
        if record["digest"] != entry["digest"]:
            raise ValueError("the payload does not have the indexed digest")
    except (zlib.error, ValueError) as error:
        raise CorruptArchive(
            f"{entry['file']} at {entry['offset']}: {error}"
        ) from error
    is_resolved = (
        entry["record_type"] == "revisit" and record["record_type"] != "revisit"
    )
    return {**entry, "payload": record["payload"]} if is_resolved else record


def _fetch_records(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[dict]:
    for file, file_entries in itertools.groupby(entries, lambda entry: entry["file"]):
        filesystem, path = _resolve_filesystem(file)
        with filesystem.open_input_file(path) as archive:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                data = archive.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                for entry in group:
                    offset = entry["offset"] - start
                    yield _decode_and_verify_record(
                        data[offset : offset + entry["length"]], entry
                    )


def resolve_revisits(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Point selected revisits at a response with the same digest, so reads return the payload.

    Revisits with no matching response in the index are left unchanged.
    """
    location_cols = [name for name, _ in _LOCATION_FIELDS]
    responses = (
        index.where("record_type = 'response'")
        .groupBy("digest")
        .agg(F.min(F.struct(*location_cols)).alias("response"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    selection = selection.select(*_INDEX_SCHEMA.names)
    revisits = lookup(
        selection.where(is_revisit), responses, {"digest": F.col("digest")}
    )
    resolved = revisits.withColumns(
        {name: F.coalesce(f"response.{name}", name) for name in location_cols}
    )
    return selection.where(~is_revisit).unionByName(resolved.drop("response"))


def read_records(
    selection: DataFrame, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read the record for each selected index row and verify its digest.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `digest` and `payload`, which is null for
    unresolved revisits. Ranges at most `max_gap` bytes apart are coalesced into reads of up to
    `max_read` bytes. Files are partitioned into splits of that size, so a large file is read by
    many tasks. Revisits are salted to avoid skew, since they may all point to the same record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _fetch_records(_iter_rows(batches), max_gap, max_read), _RECORD_SCHEMA
        )

    num_partitions = shuffle_partitions(selection.sparkSession)
    salt = F.when(
        F.col("record_type") == "revisit", F.xxhash64("page_id", "url") % num_partitions
    )
    return (
        selection.select(*_INDEX_SCHEMA.names)
        .repartition(num_partitions, "file", F.floor(F.col("offset") / max_read), salt)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )
