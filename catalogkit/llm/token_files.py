"""Read and write token ids as binary shards for model training.

A token folder contains:

``ranks.json``
    The observed ids, most frequent first. Shards store ranks, so the 256 most common tokens take one data byte.
``shards/*.tokens``
    The documents, in ascending doc_id order when the files are sorted by name. A shard is a sequence of blocks.
    Block layout (little-endian): ``TOK1``; the document, id and data byte counts (uint64 each); one
    ``DOCUMENT_DTYPE`` record per document; the control bytes; the data bytes (see ``varbyte``).
``manifest/``
    A Parquet table with each shard's name, counts and ``start``. It is written last; unlisted shards are ignored.

A null or empty text encodes to just the end id, and texts are never truncated. Every row is a document: rows that
share a doc_id are adjacent and ordered deterministically by content, and null ids sort last. Empty input has no shards.
"""

from __future__ import annotations

import json
import logging
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)

from catalogkit.files import HadoopFileSystem
from catalogkit.llm import varbyte
from catalogkit.llm.arrays import (
    binary_array,
    flatten_with_offsets,
    lengths_to_offsets,
    split_batches,
)
from catalogkit.llm.documents import LookupTable
from catalogkit.llm.shipping import limit_arrow_batch_size
from catalogkit.llm.tokenizing import tokenize
from catalogkit.operators.ordering import SlicedWindow
from catalogkit.scratch import spool, spool_scope

log = logging.getLogger(__name__)

MAGIC = b"TOK1"
BLOCK_HEADER = "<4sQQQ"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])

BLOCK_ID_BYTES = 1 << 20
SHARD_BYTES = 16 << 20

MANIFEST_SCHEMA = "shard string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def pack_block(doc_ids: pa.Array, n_tokens: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["n_tokens"] = n_tokens
    control, data = varbyte.encode(ranks)
    header = struct.pack(BLOCK_HEADER, MAGIC, len(documents), len(ranks), len(data))
    return b"".join([header, documents.tobytes(), control, data])


def unpack_shard(
    content: memoryview, id_of_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's ``DOCUMENT_DTYPE`` records and token ids. Uses only NumPy, so training code can call it."""
    position = 0
    while position < len(content):
        magic, n_documents, n_ids, n_data_bytes = struct.unpack_from(
            BLOCK_HEADER, content, position
        )
        if magic != MAGIC:
            raise ValueError(f"no block of tokens at byte {position}")
        position += struct.calcsize(BLOCK_HEADER)
        sections = []
        for dtype, count in (
            (DOCUMENT_DTYPE, n_documents),
            ("u1", varbyte.n_control_bytes(n_ids)),
            ("u1", n_data_bytes),
        ):
            sections.append(np.frombuffer(content, dtype, count, position))
            position += sections[-1].nbytes
        documents, control, data = sections
        yield documents, id_of_rank.take(varbyte.decode(control, data, n_ids))


def _ids_by_frequency(encoded: DataFrame, id_dtype: np.dtype) -> list[int]:
    """Return token ids by descending corpus frequency. The collected result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids", BLOCK_ID_BYTES):
            counts = np.bincount(
                flatten_with_offsets(batch["ids"])[0].view(id_dtype),
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch([np.flatnonzero(totals), totals[totals > 0]], ["id", "n"])

    totals = (
        encoded.select("ids")
        .mapInArrow(count_tokens, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .collect()
    )
    return [
        token_id for token_id, _ in sorted(totals, key=lambda row: (-row[1], row[0]))
    ]


def _write_shards(
    uri: str, shard_bytes: int, blocks: Iterable[tuple[bytes, int, int]]
) -> Iterator[pa.RecordBatch]:
    """Write one task's (block, document count, id count) tuples to shards and yield a manifest row per shard.

    Each file is renamed from a temporary path once complete. Task retries are idempotent: same bytes, same name.
    """
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    blocks = iter(blocks)
    for shard_index, first_block in enumerate(blocks):
        name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}.tokens"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        totals = np.zeros(3, np.int64)
        with fs.open_output_stream(temp_path) as stream:
            for block, n_documents, n_ids in chain([first_block], blocks):
                stream.write(block)
                totals += (n_documents, n_ids, len(block))
                if totals[-1] >= shard_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            [[name], *totals[:, None]], ["shard", "n_documents", "n_tokens", "n_bytes"]
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each document, append ``end_id`` and write to a new folder, which all executors must be able to reach."""
    fs = HadoopFileSystem(docs.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    fs.make_folder(f"{folder}/shards")
    uri = fs.uri(f"{folder}/shards").replace("s3a://", "s3://", 1)

    with spool_scope(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        encoded, id_dtype = tokenize(docs, tokenizer_file, end_id)
        encoded = spool(
            encoded.withColumn("serial", monotonically_increasing_id()),
            compression="zstd",
        )
        id_of_rank = _ids_by_frequency(encoded, id_dtype)
        fs.create_text(f"{folder}/ranks.json", json.dumps(id_of_rank))
        rank_of_id = np.zeros(max(id_of_rank, default=0) + 1, np.uint32)
        rank_of_id[id_of_rank] = np.arange(len(id_of_rank))

        def encode_block(batch: pa.RecordBatch) -> tuple[bytes, int, int]:
            data, offsets = flatten_with_offsets(batch["ids"])
            ranks = rank_of_id.take(data.view(id_dtype))
            return (
                pack_block(
                    batch["doc_id"], np.diff(offsets) // id_dtype.itemsize, ranks
                ),
                len(batch),
                len(ranks),
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_shards(
                uri,
                shard_bytes,
                map(encode_block, split_batches(batches, "ids", BLOCK_ID_BYTES)),
            )

        sorted_docs = encoded.orderBy(
            asc_nulls_last("doc_id"), xxhash64("ids"), "serial"
        )
        shards = spool(
            sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).withColumn(
                "folder", lit(0)
            )
        )
        window = SlicedWindow(["folder"], ["shard"])
        shard_offsets = window.with_running_total(
            window.slice(shards), "n_tokens", "end"
        )
        manifest = shard_offsets.selectExpr(
            "shard", "n_documents", "n_tokens", "n_bytes", "end - n_tokens as start"
        )
        manifest.write.parquet(f"{folder}/manifest")
    log.info("wrote token files to %s", folder)


def _read_shards(
    id_of_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, content in zip(batch["start"].to_pylist(), batch["content"]):
            for documents, ids in unpack_shard(
                memoryview(content.as_buffer()), id_of_rank
            ):
                offsets = lengths_to_offsets(documents["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, ids.itemsize * offsets),
                    }
                )
                start += len(ids)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, ``start`` (global token offset), n_tokens, and ``ids`` as uint32 bytes.

    Raises ``FileNotFoundError`` if a shard listed in the manifest is missing or its size does not match.
    """
    id_of_rank = np.array(
        json.loads(HadoopFileSystem(spark, folder).read_text(f"{folder}/ranks.json")),
        "<u4",
    )
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "shard", col("n_bytes").alias("length"), "start"
    )
    shards = spark.read.format("binaryFile").load(f"{folder}/shards")
    shards = shards.select(
        substring_index("path", "/", -1).alias("shard"), "length", "content"
    )
    if missing := manifest.join(shards, ["shard", "length"], "left_anti").first():
        raise FileNotFoundError(
            f"{folder}/shards/{missing.shard} is missing or incomplete"
        )
    return (
        LookupTable(manifest)
        .join_to(shards, ["shard", "length"])
        .mapInArrow(
            partial(_read_shards, id_of_rank),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
    )
