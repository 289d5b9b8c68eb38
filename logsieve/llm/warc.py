"""Write WARC 1.1 archives, make them seekable, and read them through their indexes.

An archive gzipped as a single stream can only be read sequentially. :func:`normalize_archives`
decompresses it once, rewrites every record as a separate gzip member and stores the member offsets
in a sidecar file. This gives every task random access to any record.

Executors open the files through PyArrow, so directories must be on shared storage. Writes are
atomic: a file appears at its final path only when it is complete.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsieve.execution import materialize_lookup, materialize
from logsieve.llm import arrays
from logsieve.llm.texts import text_bytes
from logsieve.sources.filesystem import FileSystem

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".idx"

# A header longer than this many bytes is reported as corrupt.
HEADER_BYTES = 16 * 2**20

# The fastest compression level. Higher levels trade time for somewhat smaller archives.
GZIP_LEVEL = 1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, page_id long, url string, "
    "payload binary"
)
_BLANK_LINES = (b"\r\n", b"\n")
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_CORRUPT_INPUT_ERRORS = (EOFError, ValueError, gzip.BadGzipFile, zlib.error)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return each file's ``path``.

    Each file is a single gzip stream. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the largest ``page_id`` becomes the response record and the others become revisit records. Rows
    tied for the largest id are all responses, and null ids sort lowest. Null ``html`` is treated as
    empty, a null ``url`` becomes ``about:blank``, and other columns are ignored. Empty input writes
    no files.

    Use only the returned paths: a retried task writes new files and may leave orphans behind.
    """
    output_dir = _prepare_folder(pages.sparkSession, output_dir)
    payload = text_bytes("html")
    content_hash = when(octet_length(payload) >= min_revisit_bytes, sha2(payload, 256))
    # Small payloads use their page id as the join key, which matches nothing and avoids skew.
    join_key = coalesce(content_hash, col("page_id").cast("string"))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), join_key.alias("content")
    )
    canonical_pages = (
        pages.select("page_id", content_hash.alias("content"))
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("content").isNotNull() & (col("copies") > 1))
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with (
                _atomic_write(path) as file,
                gzip.GzipFile("", "wb", GZIP_LEVEL, file, 0) as stream,
            ):
                bytes_written = 0
                for row in chain([first_row], rows):
                    bytes_written += stream.write(_serialize_record(row, date))
                    if bytes_written >= archive_bytes:
                        break
            yield {"path": path}

    joined = records.join(materialize_lookup(canonical_pages), "content", "left").drop(
        "content", "copies"
    )
    return materialize(
        _map_rows(joined, write_partition, "path string", sized_by="payload")
    )


def normalize_archives(
    archives: DataFrame, output_dir: str, gzip_level: int = GZIP_LEVEL
) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` with one member per record, and index it.

    Returns ``source``, the new ``path``, ``records`` and ``error``. Record bytes and order are
    preserved, and only one compressed record is held in memory at a time. For a corrupt or
    truncated archive, records before the failure are kept and ``error`` describes it. Null and
    duplicate paths are skipped. Output names are deterministic, so reruns overwrite their output.
    """
    output_dir = _prepare_folder(archives.sparkSession, output_dir)
    paths = materialize(archives.select("path").dropna().distinct())

    def rewrite_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (_rewrite_archive(row["path"], output_dir, gzip_level) for row in rows)

    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    report_schema = "source string, path string, records long, error string"
    return materialize(
        _map_rows(partitioned_paths, rewrite_partition, report_schema, sized_by="path")
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read each record's type, id, URL, ``archive``, offset and length from the sidecar indexes."""
    directory = FileSystem(spark, directory).qualify(directory)
    index = spark.read.schema(_INDEX_SCHEMA).json(
        directory, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn("archive", concat(lit(f"{directory}/"), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by the given rows of :func:`read_index`.

    The ``payload`` of an HTTP record is its message body, which is empty for revisit records.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, members in groupby(rows, itemgetter("archive")):
            filesystem, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(
                filesystem.open_input_file(fs_path), _BUFFER_BYTES
            ) as file:
                for member in members:
                    file.seek(member["offset"])
                    yield _parse_record(
                        zlib.decompress(file.read(member["length"]), _GZIP_WBITS)
                    )

    members = index.select("archive", "offset", "length")
    return _map_rows(members, read_partition, _RECORD_SCHEMA, sized_by="archive")


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    canonical_id = page["original"]
    sha1 = hashlib.sha1(payload).hexdigest()
    is_revisit = canonical_id not in (None, page["page_id"])
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = (
        f"{http_prefix}{len(payload)}".encode()
        + _DOUBLE_CRLF
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(canonical_id, sha1) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ("\r\n".join(("WARC/1.1", *lines)).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF)
    )


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1}').urn}>"


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = _parse_header_fields(_read_header(stream))
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("warc-page-id", "")
    return _extract_index_fields(fields) | {
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "payload": block.partition(_DOUBLE_CRLF)[2] if is_http else block,
    }


def _rewrite_archive(source: str, output_dir: str, gzip_level: int) -> dict:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{output_dir}/{filename}",
        "records": 0,
        "error": None,
    }
    filesystem, fs_path = _resolve_filesystem(source)
    with (
        filesystem.open_input_stream(fs_path, None, _BUFFER_BYTES) as compressed,
        _atomic_write(report["path"] + INDEX_SUFFIX) as sidecar,
        _atomic_write(report["path"]) as archive,
    ):
        stream = gzip.GzipFile(mode="rb", fileobj=compressed)
        offset = 0
        try:
            for fields, member in _members(stream, gzip_level):
                archive.write(member)
                entry = {"archive": filename, "offset": offset, "length": len(member)}
                sidecar.write(
                    json.dumps(entry | _extract_index_fields(fields)).encode() + b"\n"
                )
                offset += len(member)
                report["records"] += 1
        except _CORRUPT_INPUT_ERRORS as error:
            report["error"] = str(error)
    return report


def _members(
    stream: BinaryIO, gzip_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record compressed as a gzip member."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
                raise EOFError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            (*parts, compressor.compress(_DOUBLE_CRLF), compressor.flush())
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its closing blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)) in _BLANK_LINES:
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    header = bytearray(line)
    while line and line not in _BLANK_LINES:
        if not (line := stream.readline(HEADER_BYTES)):
            raise EOFError("the archive ends inside a header")
        header += line
        if len(header) > HEADER_BYTES:
            raise ValueError("a header does not end")
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _extract_index_fields(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _map_rows(df: DataFrame, func: Callable, schema: str, sized_by: str) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, limiting input and output batch sizes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in arrays.slice_batches(batches, sized_by)
            for row in batch.to_pylist()
        )
        results, buffered_bytes = [], 0
        for result in func(rows):
            results.append(result)
            buffered_bytes += len(result.get("payload", b"")) + 256
            if buffered_bytes >= 4 * _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _prepare_folder(spark: SparkSession, directory: str) -> str:
    filesystem = FileSystem(spark, directory)
    filesystem.make_folder(directory)
    return filesystem.qualify(directory)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
