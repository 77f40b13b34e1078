"""Convert raw documents to training token files in five stages, persisting each stage's output.

Each stage takes a Spark session, the previous stage's documents, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, regardless of name. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.corpus import read_table
from claimrisk.llm.decontamination import drop_contaminated
from claimrisk.llm.near_duplicates import drop_near_duplicates
from claimrisk.llm.queries import build_standard_mix, build_token_index
from claimrisk.llm.toxicity import ToxicityLearner
from claimrisk.session import build_session
from claimrisk.sources.sinks import (
    resolve_output_folder,
    load_or_compute_table,
    write_table,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    model = ToxicityLearner().fit(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to match the mixture weights. Drop texts without words."""
    mixed = build_standard_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, and return the index read from disk."""
    return build_token_index(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents`` and return the final stage's table.

    Writes one Parquet table per stage and a ``token_files`` folder to ``output``. Rerunning with
    the same ``output`` skips completed document stages whose input files are unchanged.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir)
    *document_stages, (last_name, last_stage) = STAGES
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    for name, stage in document_stages:
        docs = load_or_compute_table(
            spark,
            f"{output_dir}/{name}",
            input_paths,
            partial(stage, spark, docs, sf_dir),
        )
        input_paths.append(f"{output_dir}/{name}")
    token_index = last_stage(spark, docs, sf_dir, f"{output_dir}/token_files")
    return write_table(token_index, f"{output_dir}/{last_name}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the Parquet tables")
    parser.add_argument("output", help="the folder to write to")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output).show(10)
