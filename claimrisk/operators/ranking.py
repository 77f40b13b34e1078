"""Exact ranks, running totals and quantiles within groups of any size.

A standard window sends a whole group to one task. To avoid that, each group is range-partitioned
into ordered slices. Windows run per slice and are offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import get_shuffle_partitions
from claimrisk.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


def _accumulate_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute running and group totals. Slice IDs must be non-decreasing along ``order_by``."""
    columns = [name for name in sliced.columns if name != _SLICE]
    keyed = sliced.withColumn(_GROUP, F.struct(*group_cols) if group_cols else F.lit(0))

    # One row per slice of a group, so a window over a group is bounded by the number of slices.
    slice_totals = keyed.groupBy(_GROUP, _SLICE).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        _GROUP,
        _SLICE,
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )

    slice_window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return keyed.join(offsets, [_GROUP, _SLICE]).select(
        *columns,
        *(
            (F.col(f"_{name}_before") + F.sum(measure).over(slice_window)).alias(name)
            for name, measure in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    Measures must be non-null, and ``order_by`` must have no ties within a group.
    """
    sliced = df.repartitionByRange(*group_cols, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    return _accumulate_totals(
        materialize(sliced, "slices"), group_cols, order_by, measures
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group as ``name`` and the group size as ``<name>_total``."""
    return with_running_totals(df, group_cols, order_by, {name: F.lit(1)})


def with_random_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    random_value: Column,
    key: str,
    name: str = "rank",
) -> DataFrame:
    """Rank like ``with_rank`` by a 64-bit ``random_value``, whose high bits give even slices."""
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    sliced = df.withColumn(_SLICE, F.shiftright(random_value, 64 - slice_bits))
    return _accumulate_totals(sliced, group_cols, [random_value, key], {name: F.lit(1)})


def compute_value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``frequency`` and cumulative count of each distinct non-null value per group.

    ``position`` counts the rows up to and including the value; ``position_total`` counts all
    non-null rows in the group.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    return with_running_totals(
        counts, group_cols, [value_col], {"position": F.col("frequency")}
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``compute_value_positions`` rows into an exact, linearly interpolated quantile."""
    target = (F.col("position_total") - 1) * probability
    lower = F.min(F.when(F.col("position") > F.floor(target), F.col(value_col)))
    upper = F.min(F.when(F.col("position") > F.ceil(target), F.col(value_col)))
    return lower + F.min(target - F.floor(target)) * (upper - lower)


def top_rows(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    The limit is applied within each partition before the shuffle, so group size does not matter.
    Spark pushes the limit down automatically for values up to 1,000.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
