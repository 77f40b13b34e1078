"""Write a corpus as compressed token-id files in ``doc_id`` order, and read them back.

A token folder holds ``*.pfor`` files (see ``frames``) and a Parquet ``manifest`` that lists them.
Each task attempt uses unique file names and Spark commits the manifest, so orphaned files from
failed or speculative attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.llm.batches import iter_text_batches, start_offsets
from claimrisk.llm.corpus import text_or_empty
from claimrisk.llm.frames import DOCUMENT_DTYPE, TokenFile, encode_file
from claimrisk.llm.tokenizing import Encoder
from claimrisk.operators.joins import estimate_row_bytes
from claimrisk.operators.ranking import with_running_totals
from claimrisk.session import get_shuffle_partitions
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import replacing, create_writer

_MANIFEST = "manifest"
_FILES = "files"
_FILES_READ_PER_TASK = 16


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: str,
    end_id: int,
    percentile: int,
    text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's sorted documents, and yield a manifest row for each file."""
    fs, root = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    encoder, file_idx = None, 0
    for batch in batches:
        encoder = encoder or Encoder(vocabulary, end_id)
        doc_ids = batch["doc_id"]
        for texts in iter_text_batches(batch["text"], text_bytes):
            file_doc_ids = doc_ids[: len(texts)]
            doc_ids = doc_ids[len(texts) :]
            documents = np.zeros(len(texts), DOCUMENT_DTYPE)
            documents["doc_id"] = file_doc_ids.fill_null(0).to_numpy()
            documents["is_null"] = file_doc_ids.is_null().to_numpy(zero_copy_only=False)
            ids, documents["tokens"] = encoder.encode(texts)
            file_name = f"{_FILES}/{partition_id:07d}-{file_idx:05d}-{attempt_id}.pfor"
            fs.create_dir(f"{root}/{_FILES}")
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                stream.write(encode_file(documents, ids, percentile))
            entry = {
                "part": partition_id,
                "piece": file_idx,
                "file": file_name,
                "tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry])
            file_idx += 1
            pa.default_memory_pool().release_unused()


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int = 2,
    percentile: int = 90,
    text_bytes: int = 16 * 2**20,
    task_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids under ``path`` and read them back.

    Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by text hash. A
    null or empty text is encoded as just ``end_id``, and rows are not deduplicated. Each file
    holds up to ``text_bytes`` of text, or a single larger document. Blocks are bit-packed at the
    width that fits ``percentile``% of their ids. No other columns are stored. The input size is
    estimated first, and the partition count is chosen so that each task sorts and encodes at most
    about ``task_bytes``.
    """
    if not 0 < percentile <= 100:
        raise InputError("percentile must be from 1 to 100")
    if min(text_bytes, task_bytes) < 1:
        raise InputError("text_bytes and task_bytes must be at least 1")
    spark = docs.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(estimate_row_bytes(texts))).first()[0] or 0
    # Each task encodes a distinct word only once, so larger partitions reduce the total work.
    num_partitions = max(
        -(-total_bytes // task_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_df = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with replacing(spark, path, signs=[_MANIFEST, _FILES]) as output_path:
        write_partition = partial(
            _write_files,
            folder=HadoopPath(spark, output_path).absolute,
            vocabulary=Path(vocabulary_path).read_text(encoding="utf-8"),
            end_id=end_id,
            percentile=percentile,
            text_bytes=text_bytes,
        )
        files = sorted_df.mapInArrow(
            write_partition, "part bigint, piece bigint, file string, tokens bigint"
        )
        files = materialize(files, "token-files")
        file_offsets = with_running_totals(
            files, [], ["part", "piece"], {"end": F.col("tokens")}
        )
        manifest = file_offsets.selectExpr("file", "end - tokens AS start", "tokens")
        create_writer(manifest).parquet(f"{output_path}/{_MANIFEST}")
    return read_token_files(spark, path)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
            token_file = TokenFile(stream.read())
        if token_file.tokens != entry["tokens"]:
            raise InputError(f"{entry['file']} does not match the manifest")
        documents = token_file.documents
        ids = token_file.ids(0, token_file.tokens)
        token_counts = documents["tokens"].astype(np.int64)
        offsets = (
            np.append(start_offsets(token_counts), len(ids)) * ids.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "start": entry["start"] + start_offsets(token_counts),
                "n_tokens": token_counts,
                "ids": pa.Array.from_buffers(pa.binary(), len(token_counts), buffers),
            }
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, ready for ``numpy.frombuffer``.
    """
    manifest = spark.read.parquet(f"{path}/{_MANIFEST}")
    num_partitions = max(
        manifest.count() // _FILES_READ_PER_TASK, get_shuffle_partitions(spark)
    )
    manifest = manifest.repartition(num_partitions)
    read_partition = partial(_read_files, folder=HadoopPath(spark, path).absolute)
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
