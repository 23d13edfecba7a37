"""Read and write documents as range-coded token ids in binary shard files.

A token folder contains ``shards/<partition>-<number>.tok`` files and a Parquet ``manifest``. Sorted
by name, the shards form one stream of documents ordered by id. Only shards in the manifest are
read, and Spark commits it last, so readers never see leftovers from failed or retried tasks.

Documents never span shards. Each shard has the following layout, with little-endian integers:

=============== ==============================================================
4 bytes         ``TOK1``
3 uint32        number of documents, number of blocks, CRC-32 of the index
int64 each      the index: document ids, tokens per document, bytes per block
bytes           the blocks of :mod:`daymark.llm.range_coder`
=============== ==============================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import frames, range_coder, storage
from daymark.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from daymark.llm.tokenizing import Encoder, encoder_for
from daymark.llm.words import chunk_slices
from daymark.session import ship_package
from daymark.sources.files import Folder

SHARD_IDS = 1 << 23

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIII")
_MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, n_bytes long"
_IDS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_ids: int = SHARD_IDS,
    task_bytes: int = 20 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write to a new folder in ``doc_id`` order.

    A null or empty text produces only ``eos_id``. Rows with a null id are dropped. Rows that share
    an id are all written, ordered by text, so a data mix keeps its repeated documents. Other
    columns are ignored. Each task processes about ``task_bytes`` of text and closes a shard once it
    reaches ``shard_ids`` tokens. Only the driver reads ``tokenizer_file``. Returns the manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = storage.resolve_empty_folder(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = frames.select_texts_with_id(docs)
    n_bytes = frames.text_bytes(texts)
    min_tasks = min(
        spark.sparkContext.defaultParallelism, frames.count_partitions(n_bytes, 1 << 20)
    )
    n_tasks = max(frames.count_partitions(n_bytes, task_bytes), min_tasks)
    sorted_texts = texts.repartitionByRange(n_tasks, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _iter_shards(batches, encoder_for(definition.value), eos_id, shard_ids)
        for shard_idx, (doc_ids, lengths, ids) in enumerate(shards):
            name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}.tok"
            content = serialize_shard(doc_ids, lengths, ids)
            storage.write_file(f"{folder}/shards", name, content)
            counts = {
                "n_docs": [len(doc_ids)],
                "n_tokens": [len(ids)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch({"shard": [name], **counts})

    utf8_texts = sorted_texts.withColumn("text", F.make_valid_utf8("text"))
    return frames.write_table(
        utf8_texts.mapInArrow(write_shards, _MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, the
    bytes of little-endian uint32 values. A corrupt shard fails the job.
    """
    ship_package(spark)
    folder = Folder(spark, folder).qualified()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = frames.with_prefix_sums(manifest, {"start": F.col("n_tokens")}, ["shard"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with storage.open_file(f"{folder}/shards/{shard['shard']}") as file:
                doc_ids, lengths, ids = parse_shard(file.read())
            if len(ids) != shard["n_tokens"]:
                raise range_coder.CorruptDataError(
                    f"{shard['shard']} is not the shard that is listed"
                )
            offsets = lengths_to_offsets(lengths)
            ids_column = (
                to_binary_array(offsets, ids)
                if packed
                else to_list_array(lengths, ids.view(np.int32))
            )
            starts = shard["start"] + offsets[:-1]
            columns = {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids_column,
            }
            batch_starts = np.flatnonzero(
                run_start_mask(offsets[:-1] // _IDS_PER_BATCH)
            )
            for start, end in pairwise([*batch_starts, len(doc_ids)]):
                yield pa.record_batch(columns)[start:end]

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return shards.repartition(max(manifest.count(), 1)).mapInArrow(read_shards, schema)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, shard_ids: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, per-document token counts and token ids of each shard."""
    buffer = []

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*buffer, strict=True)]
        buffer.clear()
        return columns

    for batch in batches:
        for rows in chunk_slices(batch["text"], max(shard_ids // 2, 1)):
            lengths, ids = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, np.cumsum(lengths), eos_id)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            buffer.append(
                (batch["doc_id"][rows].to_numpy().copy(), lengths + np.int64(1), ids)
            )
            if sum(len(chunk[2]) for chunk in buffer) >= shard_ids:
                yield flush()
    if buffer:
        yield flush()


def serialize_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize tokenized documents to the shard file format."""
    blocks = range_coder.encode(ids)
    index = np.concatenate(
        [doc_ids, lengths, [len(block) for block in blocks]], dtype="<i8"
    )
    header = _HEADER.pack(_MAGIC, len(doc_ids), len(blocks), zlib.crc32(index))
    return b"".join([header, index.tobytes(), *blocks])


def parse_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse a shard into document ids, token counts and token ids. No Spark session is required."""
    if len(content) < _HEADER.size or not content.startswith(_MAGIC):
        raise range_coder.CorruptDataError("this is not a token shard")
    _, n_docs, n_blocks, checksum = _HEADER.unpack_from(content)
    index = content[_HEADER.size : _HEADER.size + 8 * (2 * n_docs + n_blocks)]
    if zlib.crc32(index) != checksum:
        raise range_coder.CorruptDataError(
            "a shard's index does not match its checksum"
        )
    doc_ids, lengths, block_sizes = np.split(
        np.frombuffer(index, "<i8"), [n_docs, 2 * n_docs]
    )
    body = memoryview(content)[_HEADER.size + len(index) :]
    blocks = [
        body[start:end] for start, end in pairwise(lengths_to_offsets(block_sizes))
    ]
    return doc_ids, lengths, range_coder.decode(blocks)
