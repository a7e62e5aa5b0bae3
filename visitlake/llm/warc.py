"""Write web pages to WARC 1.1 archives (ISO 28500) and read them back.

Each record is a separate gzip member, which allows random access from an index. Tasks stream the
archives through PyArrow filesystems, so the directory must be accessible to all executors.
"""

import base64
import gzip
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_dt_interval,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize
from visitlake.sources import storage

RESPONSE, REVISIT = "response", "revisit"

# Constants defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_READ_CHUNK_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    compression: int = 3,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return an (archive, records) manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes a
    response, and the others become revisits that refer to it. Record dates come from the timestamp
    `captured_at`, defaulting to 1970-01-01. Nothing in `output_dir` is overwritten. Failed tasks
    can leave orphan files, so rely on the returned manifest for the list of archives.

    Null html is written as an empty payload. A null url or ID is omitted from its record, and null
    IDs sort last. Duplicate rows produce identical records. Other columns are ignored, and empty
    input produces no files.
    """
    capture_time = lit(None).cast("timestamp") if captured_at is None else captured_at
    since_epoch = make_dt_interval(secs=zeroifnull(unix_seconds(capture_time)))
    utc_string = (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")
    date = concat(translate(utc_string, " ", "T"), lit("Z")).alias("date")
    page = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url", date)
    payload = coalesce("html", lit("")).cast("binary")
    payload_hash = unhex(sha2(payload, 256))
    hashed_pages = pages.select(page, payload, payload_hash).toDF(
        "page", "payload", "key"
    )

    originals = materialize(
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = when(col("original") != col("page"), col("original")).alias("original")
    records = skew_aware_join(hashed_pages, originals, "key", spread_by="page").select(
        "page", "payload", original
    )

    storage.make_directory(pages.sparkSession, output_dir)
    output_uri = storage.qualify_path(pages.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            gzip.compress(_serialize_record(**row), compression, mtime=0)
            for row in rows
        )
        for first in members:
            archive = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            count = _write_gzip_members(
                archive, itertools.chain([first], members), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "records": [count]})

    return materialize(
        records.mapInArrow(write_partition, "archive string, records long")
    )


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the .warc.gz files listed in the `archive` column.

    Returns archive, the record's offset and length in it, record_type, page_id, url, date,
    refers_to, payload_bytes, payload_digest (base32 SHA-1) and, if `payloads` is set, the response
    payload. Each archive is read by one task as consecutive rows. Missing headers become null.
    A truncated archive or a payload digest mismatch fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for offset, length, record in _iter_gzip_members(archive):
                if row := _parse_record(record, payloads):
                    rows.append(
                        {"archive": archive, "offset": offset, "length": length, **row}
                    )
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    # Set the partition count explicitly: the paths are tiny compared with the data they point to.
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _serialize_record(page: dict, payload: bytes, original: dict | None) -> bytes:
    """Serialize a response, or a revisit if `original` is given. Both include the HTTP headers."""
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_headers(_VERSION, fields) + block + _BLANK_LINE


def _parse_record(record: bytes, include_payload: bool) -> dict | None:
    fields, body = _split_headers_and_body(record)
    if fields.get("warc-type") not in (RESPONSE, REVISIT):
        return None
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not end with its gzip member"
        )
    http_headers, payload = _split_headers_and_body(body[:length])
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest if algorithm == "sha1" else None
    if fields["warc-type"] == REVISIT:
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = expected_digest
    else:
        size, digest = len(payload), _digest(payload)
    if expected_digest not in (None, digest):
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} contradicts its digest"
        )
    return {
        "record_type": fields["warc-type"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if include_payload else None,
    }


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str | None:
    """Percent-encode characters that are invalid in a URI, to prevent header injection."""
    return url and quote(url, _URI_PUNCTUATION)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _resolve_filesystem(archive: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(archive, ":/@") if ":/" in archive else archive
    )


def _write_gzip_members(
    archive: str, members: Iterable[bytes], target_bytes: int
) -> int:
    """Write members until the file reaches `target_bytes`, and return the number written.

    The file is written under a temporary name and renamed only when complete.
    """
    file_system, path = _resolve_filesystem(archive)
    count = 0
    with file_system.open_output_stream(
        f"{path}.open", buffer_size=_BATCH_BYTES
    ) as stream:
        for count, member in enumerate(members, start=1):
            stream.write(member)
            if stream.tell() >= target_bytes:
                break
    file_system.move(f"{path}.open", path)
    return count


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member in a file."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            parts, length = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_CHUNK_BYTES)):
                    raise EOFError(f"{archive} ends inside the record at byte {offset}")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(parts)
            offset += length - len(buffer)
