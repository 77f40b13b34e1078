"""Bounded, reproducible sampling of labelled texts for model training."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.draws import random_fraction, random_index

MAX_CLASSES = 256


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the ``doc_id`` string's CRC-32 mod ``num_folds`` is ``fold``. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def count_per_class(df: DataFrame, max_classes: int = MAX_CLASSES) -> dict[object, int]:
    """Count rows per non-null ``label``, raising if there are more than ``max_classes`` labels."""
    counts_df = df.filter("label IS NOT NULL").groupBy("label").count()
    class_counts = counts_df.limit(max_classes + 1).collect()
    if len(class_counts) > max_classes:
        raise InputError(
            f"the model has room for {max_classes} labels, and the rows have more"
        )
    return dict(sorted(class_counts))


def sample_per_class(
    df: DataFrame,
    class_counts: Mapping[object, int],
    max_rows: int,
    seed: int,
    key: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per ``label``, ranked in ``place`` by ``key`` hash.

    Each class is downsampled before the shuffle using ``class_counts``, so only about
    ``2 * max_rows`` rows per class are shuffled regardless of table size.
    """
    if not class_counts:
        return df.limit(0).withColumn("place", F.lit(0))
    fractions = (
        (F.lit(label), F.lit(2 * max_rows / size))
        for label, size in class_counts.items()
    )
    fraction = F.create_map(*itertools.chain.from_iterable(fractions))[F.col("label")]
    random_value = random_fraction(seed, "sample", key)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(random_value, *df.columns)
    )
    sampled_df = df.filter(random_value < fraction).distinct()
    return sampled_df.withColumn("place", row_number).filter(F.col("place") <= max_rows)


def excerpt(length: int, seed: int) -> Column:
    """Return up to ``length`` characters of ``text``, starting at a seeded random offset."""
    num_offsets = F.greatest(F.length("text") - length + 1, F.lit(1))
    start = random_index(num_offsets, seed, "excerpt", "text").cast("int")
    return F.substring("text", start + 1, length)
