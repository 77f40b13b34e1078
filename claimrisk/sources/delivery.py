"""CSV deliveries with per-file headers, stored as files or as a table of raw lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.functions.csv_text import header_names, split_fields
from claimrisk.operators.joins import broadcast_if_small
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.literals import empty_table, create_literal_df
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import SUCCESS_MARKER, replacing, create_writer

_LINES_PER_CHUNK = 500_000
_TEXT_LINES_SCHEMA = "folder string, path string, start bigint, line_text string"
_FILE_NAMES_DIR = "_names"
_FILE_KEY = ["folder", "file_name"]
_SPLIT_KEY = ["folder", "path", "start"]


def add_split_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add file split metadata to each row of a batch or streaming text source."""
    return text_df.select(
        F.lit(folder).alias("folder"),
        F.expr("_metadata.file_path AS path"),
        F.expr("_metadata.file_block_start AS start"),
        F.expr("value AS line_text"),
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Return ``path`` relative to ``root``, or its base name if ``root`` is the file itself."""
    literal_prefix = re.sub(r"[^/]*[*?\[{].*", "", HadoopPath(spark, root).absolute)
    segments = F.array_remove(F.split("path", "/"), "")
    start_index = F.least(
        F.lit(len(re.findall("[^/]+", literal_prefix)) + 1), F.size(segments)
    )
    encoded_path = F.array_join(F.slice(segments, start_index, F.size(segments)), "/")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _with_file_names(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add ``file_name`` for each ``path``, mapping chunks back to their source file's name."""
    spark = df.sparkSession
    name = F.lit(None).cast("string")
    for folder, root in paths.items():
        name = F.when(F.col("folder") == folder, _relative_path(spark, root)).otherwise(
            name
        )
    lookup_paths = {
        re.sub(r"/folder=[^/]*/?\Z", f"/{_FILE_NAMES_DIR}", root)
        for root in paths.values()
    }
    lookup_paths = [
        path
        for path in lookup_paths - {*paths.values()}
        if HadoopPath(spark, path).exists()
    ]
    if not lookup_paths:
        return df.withColumn("file_name", name)
    name_lookup = (
        spark.read.schema("file_id string, file_name string")
        .parquet(*lookup_paths)
        .distinct()
    )
    chunks = df.withColumn(
        "file_id", F.regexp_extract("path", r"/piece=\d+-(\w+)/[^/]*\z", 1)
    )
    return chunks.join(name_lookup, "file_id", "left").select(
        *df.columns, F.coalesce("file_name", name).alias("file_name")
    )


@dataclass(frozen=True)
class Delivery:
    """Raw CSV lines, with headers stored once per file block rather than per line.

    ``lines`` contains ``position`` and ``line_text``. ``blocks`` contains ``folder``,
    ``file_name``, ``header_text``, ``header_position`` (null unless the block contains the header)
    and the ``offset`` that converts a position to a line number. The two join on the ``key``
    columns. ``listed`` maps the fully read folders to their paths, so that empty files can also
    be listed.
    """

    lines: DataFrame
    blocks: DataFrame
    key: Sequence[str]
    listed: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, lines: DataFrame) -> Delivery:
        """Build a delivery from a table with the ``delivery_lines`` schema.

        The row with the lowest ``line_no`` in each file is treated as its header.
        """
        blocks = lines.groupBy(*_FILE_KEY).agg(
            F.min_by("line_text", "line_no").alias("header_text"),
            F.min("line_no").alias("header_position"),
            F.lit(0).alias("offset"),
        )
        indexed_lines = lines.withColumnRenamed("line_no", "position")
        return cls(indexed_lines, materialize(blocks, "headers"), _FILE_KEY)

    @classmethod
    def from_text(
        cls,
        text_df: DataFrame,
        paths: Mapping[str, str],
        materializer: Callable[[DataFrame], DataFrame],
    ) -> Delivery:
        """Build a delivery from the ``add_split_metadata`` output for ``paths``.

        Lines get consecutive positions within each split as they are read, so one offset per
        split gives line numbers for files of any size without a shuffle. The lines are persisted
        with ``materializer`` because a second read may produce different splits after the cluster
        gains or loses executors.
        """
        lines = materializer(
            text_df.withColumn("position", F.monotonically_increasing_id())
        )
        splits = lines.groupBy(*_SPLIT_KEY).agg(
            F.expr("min(position) AS first_position"),
            F.expr("if(start = 0, min_by(line_text, position), NULL) AS first_line"),
            F.expr("count(*) - int(start = 0) AS data_lines"),
        )
        file_window = Window.partitionBy(*_FILE_KEY).orderBy("path", "start")
        preceding_line_count = F.sum("data_lines").over(file_window) - F.col(
            "data_lines"
        )
        blocks = _with_file_names(splits, paths).select(
            *_SPLIT_KEY,
            "file_name",
            F.last("first_line", ignorenulls=True)
            .over(file_window)
            .alias("header_text"),
            F.expr("if(start = 0, first_position, NULL) AS header_position"),
            (
                preceding_line_count + F.expr("if(start = 0, 1, 2) - first_position")
            ).alias("offset"),
        )
        return cls(lines, broadcast_if_small(materializer(blocks)), _SPLIT_KEY)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> Delivery:
        """Build a delivery from CSV file or folder paths, keyed by their ``folder`` label.

        Each ``file_name`` is the file's path relative to its folder.
        """
        text_dfs = [
            add_split_metadata(spark.read.text(path, recursiveFileLookup=True), folder)
            for folder, path in paths.items()
        ]
        text_df = reduce(
            DataFrame.union, text_dfs or [empty_table(spark, _TEXT_LINES_SCHEMA)]
        )
        materializer = partial(materialize, purpose="delivered-lines")
        return replace(cls.from_text(text_df, paths, materializer), listed=paths)

    def _with_headers(self) -> DataFrame:
        parsed_blocks = self.blocks.withColumn("header", split_fields("header_text"))
        return parsed_blocks.withColumn("header", header_names("header"))

    def files(self) -> DataFrame:
        """Return each file's ``folder``, ``file_name`` and ``header`` (lowercase column names)."""
        spark = self.lines.sparkSession
        headers = self._with_headers().select(*_FILE_KEY, "header")
        listing = [
            {"folder": folder, "path": file}
            for folder, path in self.listed.items()
            for file in spark.read.text(path, recursiveFileLookup=True).inputFiles()
        ]
        if not listing:
            return headers.distinct()
        all_files = (
            _with_file_names(create_literal_df(spark, listing), self.listed)
            .select(_FILE_KEY)
            .distinct()
        )
        file_headers = all_files.join(headers.distinct(), _FILE_KEY, "left")
        return file_headers.withColumn("header", F.coalesce("header", F.array()))

    def data_lines(self, **per_file_columns: Column) -> DataFrame:
        """Return the non-header lines, with ``per_file_columns`` precomputed from file headers."""
        blocks = self._with_headers().withColumns(per_file_columns)
        return (
            self.lines.join(blocks, list(self.key))
            .filter("NOT position <=> header_position")
            .selectExpr(
                *_FILE_KEY,
                "offset + position AS line_no",
                "line_text",
                *per_file_columns,
            )
        )

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Parse ``data_lines`` into ``fields``.

        ``ragged`` flags rows whose field count differs from the header's.
        """
        lines = self.data_lines(width=F.size("header"), **per_file_columns)
        parsed_lines = lines.withColumn("fields", split_fields("line_text"))
        return parsed_lines.withColumn("ragged", F.expr("size(fields) != width")).drop(
            "width"
        )


def is_unpacked(spark: SparkSession, root: str) -> bool:
    """Return whether ``unpack`` finished writing ``root``."""
    return HadoopPath(spark, root).holds(f"{_FILE_NAMES_DIR}/{SUCCESS_MARKER}")


def get_unpacked_folders(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> dict[str, str]:
    """Map each of ``folders`` to its unpacked path, omitting those with no output."""
    paths = {folder: f"{root}/folder={folder}" for folder in folders}
    return {
        folder: path
        for folder, path in paths.items()
        if HadoopPath(spark, path).exists()
    }


def unpack(
    lines: DataFrame,
    root: str,
    folders: Sequence[str],
    lines_per_piece: int = _LINES_PER_CHUNK,
) -> dict[str, str]:
    """Write a table of raw lines as CSV files under ``root`` and return the folder paths.

    Large files are split into chunks that each repeat the header, so they can be written in
    parallel. Chunk paths use a hash of the file name, which may contain arbitrary characters. A
    sidecar lookup table stores the original names, so ``Delivery`` can read the chunks back as a
    single file under its original name.
    """
    delivery = Delivery.from_table(lines.filter(F.col("folder").isin(*folders)))
    data_lines = delivery.data_lines(header_line=F.col("header_position")).selectExpr(
        *_FILE_KEY,
        f"(line_no - header_line - 1) div {lines_per_piece} AS piece",
        "line_no",
        "line_text",
    )
    chunks = (
        data_lines.select(*_FILE_KEY, "piece")
        .union(delivery.blocks.selectExpr(*_FILE_KEY, "0"))
        .distinct()
    )
    headers = chunks.join(delivery.blocks, _FILE_KEY).selectExpr(
        *_FILE_KEY, "piece", "header_position AS line_no", "header_text AS line_text"
    )
    file_id = F.sha2("file_name", 256).alias("file_id")
    sorted_lines = (
        data_lines.union(headers)
        .withColumn("piece", F.format_string("%019d-%s", "piece", file_id))
        .repartition("folder", "piece")
        .sortWithinPartitions("folder", "piece", "line_no")
        .select("folder", "piece", "line_text")
    )
    with replacing(lines.sparkSession, root) as target:
        create_writer(sorted_lines).partitionBy("folder", "piece").text(target)
        create_writer(delivery.blocks.select(file_id, "file_name")).parquet(
            f"{target}/{_FILE_NAMES_DIR}"
        )
    return get_unpacked_folders(lines.sparkSession, root, folders)
