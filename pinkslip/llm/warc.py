"""Make WARC archives seekable and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
Normalization decompresses it once, writes each record as a separate gzip member, and stores the offsets in a sidecar
index file. Any gzip reader still sees the same bytes, while Spark can distribute one archive's records across tasks.

Tasks open the files through ``pyarrow.fs``, so the directories must be on a file system that it supports.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pinkslip.llm.arrays import Batches
from pinkslip.scaling.reuse import checkpoint_reliably
from pinkslip.sources import filesystem

INDEX_SUFFIX = ".idx"

_TEXT, _LONG = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": _TEXT,
        "archive": _TEXT,
        "records": _LONG,
        "bytes": _LONG,
        "error": _TEXT,
    }
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string, digest string"
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "offset": _LONG,
        "headers": pa.map_(_TEXT, _TEXT),
        "payload": pa.binary(),
    }
)

# Maps each metadata column of the index to its WARC header field.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "digest": "warc-payload-digest",
}

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


class MalformedRecordError(ValueError):
    """Raised when the bytes at the current position of an archive are not a valid WARC record."""


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the next record's raw header and its fields, keyed by lowercase name. Both are empty at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise MalformedRecordError("no WARC version line")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline(_BUFFER_BYTES)).strip():
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" or not lines[-2].endswith(b"\n"):
            fields[name] = fields.get(name, "") + text.rstrip("\r\n")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecordError("no Content-Length")
    return b"".join([*lines, line]), fields


def _members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Only the compressed record is held fully in memory."""
    while True:
        header, fields = _read_header(stream)
        if not header:
            return
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        compressed = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while chunk := stream.read(min(remaining_bytes, _BUFFER_BYTES)):
            compressed.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise MalformedRecordError(
                "a record does not end where its Content-Length says"
            )
        yield fields, b"".join(
            [*compressed, compressor.compress(_RECORD_END), compressor.flush()]
        )


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on completion, so that task retries are safe."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _normalize_file(source: str, target: str, compression_level: int) -> dict:
    # The hash prevents name collisions between archives from different directories.
    stem = unquote(source.rpartition("/")[2]).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    uri = f"{target}/{quote(name)}"
    record_count, offset, error = 0, 0, None
    # The archive is published before its index, so an index never points at a missing file.
    with _open(source) as raw, _atomic_write(
        uri + INDEX_SUFFIX
    ) as index, _atomic_write(uri) as archive:
        try:
            for fields, member in _members(
                gzip.GzipFile(fileobj=raw, mode="rb"), compression_level
            ):
                entry = {"archive": name, "offset": offset, "length": len(member)}
                entry |= {
                    column: fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": name,
        "records": record_count,
        "bytes": offset,
        "error": error,
    }


def _folder_uri(spark: SparkSession, directory: str) -> str:
    return quote(filesystem.qualify_path(spark, directory), safe="/:@")


def normalize_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite every ``*.gz`` archive under ``source`` into ``target``, with one gzip member per record and an index.

    Returns one manifest row per archive: its ``source``, its new name ``archive``, its ``records`` and ``bytes``
    counts, and an ``error``. For a corrupt archive, records before the corruption are kept and ``error`` gives the
    cause. Empty archives stay empty, and multi-member archives are read like any other. The job is idempotent:
    rerunning it produces the same files.
    """
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    paths = checkpoint_reliably(files.select("_metadata.file_path"))
    target_uri = _folder_uri(spark, target)

    def normalize_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                _normalize_file(path, target_uri, compression_level)
                for path in batch["file_path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _MANIFEST_SCHEMA)

    partitioned = paths.repartitionByRange(max(paths.count(), 1), "file_path")
    return checkpoint_reliably(
        partitioned.mapInArrow(normalize_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``, ``digest``."""
    return spark.read.json(
        directory, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_header(stream)
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    if fields.get("content-type", "").startswith("application/http"):
        while block.readline().strip():
            pass
    return {"headers": fields, "payload": block.read()}


def read_records(
    entries: DataFrame, directory: str, partition_bytes: int = 32 << 20
) -> DataFrame:
    """Read the ``archive``, ``offset``, ``headers`` and ``payload`` of the records for the given index entries.

    Filter the output of :func:`read_index` to fetch a subset. Header names are lowercased, and HTTP headers are
    stripped from payloads. Each task reads adjacent records in order, about ``partition_bytes`` of compressed data.
    """
    directory_uri = _folder_uri(entries.sparkSession, directory)

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for batch in batches:
            by_archive = pa.table(batch).group_by("archive", use_threads=False)
            for group in by_archive.aggregate(
                [("offset", "list"), ("length", "list")]
            ).to_pylist():
                with _open(f"{directory_uri}/{quote(group['archive'])}") as archive:
                    for offset, length in zip(
                        group["offset_list"], group["length_list"], strict=True
                    ):
                        record = _parse_member(archive.read_at(length, offset))
                        records.append(
                            {"archive": group["archive"], "offset": offset, **record}
                        )
                        buffered_bytes += length + len(record["payload"])
                        if buffered_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                            records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    byte_ranges = entries.select("archive", "offset", "length")
    # By default, Spark would size partitions by the small index rather than by the records it references.
    num_partitions = (
        byte_ranges.agg(F.sum("length")).first()[0] or 0
    ) // partition_bytes + 1
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    partitioned = byte_ranges.repartitionByRange(
        max(num_partitions, parallelism), "archive", "offset"
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )
