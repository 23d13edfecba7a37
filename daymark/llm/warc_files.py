"""Import and export :mod:`daymark.llm.warc` records as standard WARC files."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from daymark.llm import frames, storage
from daymark.llm.warc import RECORD_END, serialize_record
from daymark.session import ship_package

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?i)\nContent-Type:[ \t]*application/http")
_GZIP_MAGIC = b"\x1f\x8b"


def write_files(
    records: DataFrame, folder: str, file_bytes: int = 64 << 20
) -> DataFrame:
    """Write records to a new folder of ``.warc.gz`` files, with one gzip member per record.

    Returns a manifest of ``file`` and ``n_records``, also saved in the folder as ``_manifest``.
    """
    ship_package(records.sparkSession)
    folder = storage.resolve_empty_folder(records.sparkSession, folder)

    def compress_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[bytes]]:
        members, size = [], 0
        for record in (value.as_py() for batch in batches for value in batch["record"]):
            members.append(gzip.compress(record, 6, mtime=0))
            size += len(members[-1])
            if size >= file_bytes:
                yield members
                members, size = [], 0
        if members:
            yield members

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, members in enumerate(compress_into_chunks(batches)):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.gz"
            storage.write_file(folder, name, b"".join(members))
            yield pa.record_batch({"file": [name], "n_records": [len(members)]})

    # Sort within partitions so that a retried task writes identical files.
    sorted_records = (
        records.select(serialize_record().alias("record"))
        .dropna()
        .sortWithinPartitions("record")
    )
    manifest = sorted_records.mapInArrow(write_partition, "file string, n_records long")
    return frames.write_table(manifest, f"{folder}/_manifest")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files at ``path``. A malformed file fails the job.

    Files are streamed, so they may be of any size. A revisit record has no payload of its own.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in (
            value.as_py() for batch in batches for value in batch["path"]
        ):
            with io.BufferedReader(storage.open_file(file_path)) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek(2)[:2] == _GZIP_MAGIC
                    else raw
                )
                for records in batched(_parse_records(stream, file_path), 64):
                    headers, payloads = zip(*records, strict=True)
                    columns = {
                        "header": headers,
                        "payload": payloads,
                        "inline": [True] * len(records),
                    }
                    yield pa.record_batch(columns)

    return files.mapInArrow(
        read_partition, "header binary, payload binary, inline boolean"
    )


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        while not warc_header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{file_path} has a record without a WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{file_path} has a record that is not as long as it says")
        http_header, sep, _ = (
            block.partition(b"\r\n\r\n")
            if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
            else (b"",) * 3
        )
        yield warc_header + http_header + sep, block[len(http_header + sep) :]
