"""Sinks for job output: Parquet tables and lossless CSV folders.

A rerun replaces its output without deleting anything. The new table is written to a staging path
and swapped in when complete; the previous one is archived in a sibling ``_replaced`` folder.
"""

from __future__ import annotations

import datetime
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimrisk.errors import InputError
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
MANIFEST = "_manifest.json"

# Quoted values may span lines, so the CSV files are not splittable and must stay small.
_CSV_ROWS_PER_FILE = 500_000
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, job_name: str
) -> str:
    """Return the job's output folder: ``output_path`` if given, otherwise a new scratch path."""
    return output_path.rstrip("/") if output_path else new_scratch_path(spark, job_name)


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Move staged output to ``path`` if a job stopped right after archiving the previous output."""
    target = HadoopPath(spark, path)
    parent, _, name = target.absolute.rpartition("/")
    folder = HadoopPath(spark, parent)
    if not folder.holds("_replaced") or target.exists():
        return
    for staging_path in folder.matching("_incoming-*"):
        version = staging_path.rpartition("/_incoming-")[2]
        if version.rsplit("-", 2)[0] == name and folder.holds(f"_replaced/{version}"):
            HadoopPath(spark, staging_path).move_to(path)
            logger.info("finished the interrupted replacement of %s", path)
            return


@contextmanager
def replacing(
    spark: SparkSession, path: str, signs: Sequence[str] = ()
) -> Iterator[str]:
    """Yield an unused write path whose contents are at ``path`` once the context exits cleanly.

    An existing ``path`` must be empty or contain Spark write artifacts or one of the extra markers
    in ``signs``. This prevents a mistyped path from replacing unrelated files.
    """
    recover_interrupted_swap(spark, path)
    target = HadoopPath(spark, path)
    if not target.exists():
        yield path
        return
    has_marker = any(
        target.holds(name) for name in (SUCCESS_MARKER, "_temporary", *signs)
    )
    if not (has_marker or target.is_empty_folder() or target.matching("part-*")):
        raise InputError(f"{path} exists and is not the output of an earlier run")
    parent, _, name = target.absolute.rpartition("/")
    write_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_path = f"{parent}/_incoming-{name}-{write_id}"
    yield staging_path
    archive_path = f"{parent}/_replaced/{name}-{write_id}"
    target.move_to(archive_path)
    HadoopPath(spark, staging_path).move_to(path)
    logger.info("replaced %s; the earlier output is now %s", path, archive_path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back."""
    spark = df.sparkSession
    with replacing(spark, path) as target:
        create_writer(df).parquet(target, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    input_fingerprint: str | None = None,
    compress: bool = False,
) -> DataFrame:
    """Write a CSV folder with headers, replacing any previous output, and read it back.

    Nulls are written as empty fields and empty strings as ``""``. A manifest, written last,
    records the schema and ``input_fingerprint`` and marks the folder as complete. ``compress``
    enables gzip compression.
    """
    spark = df.sparkSession
    options = _CSV_DIALECT | (_GZIP if compress else {})
    with replacing(spark, path) as target:
        create_writer(df).options(maxRecordsPerFile=_CSV_ROWS_PER_FILE, **options).csv(
            target
        )
        _write_manifest(df, target, input_fingerprint)
    return read_csv(spark, path)


def _write_manifest(df: DataFrame, path: str, input_fingerprint: str | None) -> None:
    manifest = {"schema": df.schema.jsonValue(), "made_from": input_fingerprint}
    HadoopPath(df.sparkSession, f"{path}/{MANIFEST}").write_text(json.dumps(manifest))


def _manifest(spark: SparkSession, path: str) -> dict | None:
    recover_interrupted_swap(spark, path)
    manifest_path = HadoopPath(spark, f"{path}/{MANIFEST}")
    return json.loads(manifest_path.read_text()) if manifest_path.exists() else None


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed ``write_csv`` folder, preserving the original types and values."""
    manifest = _manifest(spark, path)
    if manifest is None:
        raise InputError(f"{path} is missing or was not written to the end")
    # A nullValue sentinel that never occurs in the data keeps "" distinct from an empty field.
    return (
        spark.read.schema(StructType.fromJson(manifest["schema"]))
        .options(
            nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST", **_CSV_DIALECT
        )
        .csv(path)
    )


def _fingerprint(spark: SparkSession, input_paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all input files without opening them."""
    files = spark.read.load(
        list(input_paths), format="binaryFile", recursiveFileLookup=True
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files.selectExpr(
        f"concat_ws(' ', count(*), 'files', {digest_expr})"
    ).first()[0]


def csv_stage(
    spark: SparkSession,
    path: str,
    input_paths: Sequence[str],
    compute: Callable[[], DataFrame],
    compress: bool = False,
) -> DataFrame:
    """Run a restartable CSV stage, reusing completed output if the input files are unchanged."""
    input_fingerprint = _fingerprint(spark, input_paths)
    manifest = _manifest(spark, path)
    if manifest is not None and manifest["made_from"] == input_fingerprint:
        logger.info("reusing the finished stage %s", path)
        return read_csv(spark, path)
    return write_csv(compute(), path, input_fingerprint, compress)


def load_or_compute_table(
    spark: SparkSession,
    path: str,
    input_paths: Sequence[str],
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Run a restartable Parquet stage, reusing completed output if the input files are unchanged."""
    input_fingerprint = _fingerprint(spark, input_paths)
    manifest = _manifest(spark, path)
    if manifest is not None and manifest["made_from"] == input_fingerprint:
        logger.info("reusing the finished stage %s", path)
        return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    df = compute()
    with replacing(spark, path) as target:
        create_writer(df).parquet(target)
        _write_manifest(df, target, input_fingerprint)
    return spark.read.schema(df.schema).parquet(path)


def require_disjoint_paths(
    spark: SparkSession, output_path: str, input_paths: Sequence[str]
) -> None:
    """Raise ``InputError`` if the output path equals, contains or is inside any input path."""
    target = HadoopPath(spark, output_path).absolute + "/"
    for path in input_paths:
        source = HadoopPath(spark, path).absolute + "/"
        if source.startswith(target) or target.startswith(source):
            raise InputError(f"the output {output_path} overlaps the input {path}")
