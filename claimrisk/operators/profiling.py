"""Descriptive statistics that work on any table."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.ratios import percent
from claimrisk.functions.recode import fill_null_zero
from claimrisk.operators.joins import lookup_join
from claimrisk.operators.ranking import quantile, compute_value_positions
from claimrisk.session import get_shuffle_partitions


def explode_mappings(*rows: Mapping[str, Column | str | int | None]) -> Column:
    """Return a generator column for ``select`` that emits one row per name-to-value mapping."""
    structs = (
        F.struct(*(F.lit(cell).alias(name) for name, cell in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, using a join to avoid moving a whole group to one task."""
    summary = rows.groupBy(*group).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return lookup_join(rows, summary, group)


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return the data type, ``row_count`` and ``null_count`` of every column in one pass."""
    counts = rows.selectExpr(
        "count(*) AS row_count",
        *(
            f"count(`{name}`) AS filled_{index}"
            for index, name in enumerate(rows.columns)
        ),
    )
    return counts.select(
        explode_mappings(
            *(
                {
                    "column_name": name,
                    "data_type": dtype,
                    "filled": F.col(f"filled_{index}"),
                }
                for index, (name, dtype) in enumerate(rows.dtypes)
            )
        ),
        "row_count",
    ).selectExpr(
        "column_name", "data_type", "row_count", "row_count - filled AS null_count"
    )


def count_distinct_values(
    rows: DataFrame, columns: Sequence[str], subset_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact cardinality of each column within each named subset in one pass.

    Null counts as one value. ``is_key`` is true if a column has no nulls or duplicates.
    """
    unpivoted = rows.select(
        explode_mappings(
            *(
                {"column_name": name, "value": F.col(name).cast("string")}
                for name in columns
            )
        ),
        *(
            predicate.alias(f"part_{index}")
            for index, predicate in enumerate(subset_filters.values())
        ),
    )
    per_value = unpivoted.groupBy("column_name", "value").agg(
        *(
            F.count_if(f"part_{index}").alias(f"part_{index}")
            for index in range(len(subset_filters))
        )
    )
    frequencies = per_value.select(
        "column_name",
        F.isnull("value").alias("missing"),
        explode_mappings(
            *(
                {"table_name": name, "uses": F.col(f"part_{index}")}
                for index, name in enumerate(subset_filters)
            )
        ),
    )
    # Add a zero-count row per subset and column so that empty subsets still appear in the result.
    placeholders = rows.sparkSession.range(1).select(
        explode_mappings(
            *(
                {
                    "column_name": column,
                    "missing": False,
                    "table_name": subset,
                    "uses": 0,
                }
                for subset, column in itertools.product(subset_filters, columns)
            )
        )
    )
    return (
        frequencies.unionByName(placeholders)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("uses").alias("row_count"),
            F.count_if(F.col("uses") > 0).alias("distinct_count"),
            F.expr("bool_and(uses <= if(missing, 0, 1))").alias("is_key"),
        )
    )


def compute_join_coverage(
    rows: DataFrame, lookup: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Count join keys and rows, and sum ``amount_col``, for each match status.

    A key is matched (on both sides), unlisted (only in ``rows``) or unused (only in ``lookup``).
    """
    key_totals = rows.groupBy(key).agg(
        F.count("*").alias("uses"), F.sum(amount_col).alias("amount")
    )
    joined = key_totals.join(
        lookup.select(key, F.lit(True).alias("listed")), key, "full"
    )
    status_conditions = {
        "matched": "uses IS NOT NULL AND listed",
        "unlisted": "listed IS NULL",
        "unused": "uses IS NULL",
    }
    status_totals = (
        F.struct(
            F.lit(status).alias("status"),
            F.count_if(F.expr(condition)).alias("ids"),
            fill_null_zero(F.sum(F.when(F.expr(condition), F.col("uses")))).alias(
                "uses"
            ),
            fill_null_zero(F.sum(F.when(F.expr(condition), F.col("amount")))).alias(
                "amount"
            ),
        )
        for status, condition in status_conditions.items()
    )
    return joined.agg(F.array(*status_totals).alias("statuses")).select(
        F.lit(key).alias("link"), F.inline("statuses")
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct ``value`` of each column, cast to string and including null."""
    as_strings = rows.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def compute_value_shares(
    rows: DataFrame, column: str, threshold_pct: float = 0.0
) -> DataFrame:
    """Return the count and share of non-null values in over ``threshold_pct`` percent of rows."""
    total = rows.agg(F.count("*")).scalar()
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .withColumn("pct", percent("count", total))
        .filter(F.col("pct") > threshold_pct)
    )


def compute_class_balance(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute the size and share of each ``label``, and two class weights that offset imbalance."""
    sizes = rows.groupBy("label").agg(
        F.sum(F.lit(1) if weight is None else weight).alias("size")
    )
    classes = sizes.agg(
        F.collect_list(F.struct("label", F.col("size").alias("members"))).alias(
            "classes"
        ),
        F.sum("size").alias("total"),
    ).select(F.inline("classes"), "total")
    return classes.select(
        "label",
        "members",
        percent("members", "total").alias("pct"),
        F.expr("total / (2 * members) AS balanced_weight"),
        F.expr("(total - members) / members AS other_to_own"),
    )


def melt(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with ``value`` cast to double."""
    numeric = rows.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return numeric.unpivot(list(id_cols), list(features), "feature", "value")


def compute_class_means(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per binary ``label``, raw and as a z-score over both labels."""

    def build_class_stats(label: int) -> Column:
        in_class = F.col("label") == label
        return F.struct(
            F.lit(label).alias("label"),
            F.bool_or(in_class).alias("occurs"),
            F.count(F.when(in_class, F.col("value"))).alias("provider_count"),
            F.avg(F.when(in_class, F.col("value"))).alias("mean_value"),
        )

    feature_stats = (
        melt(rows, ["label"], features)
        .groupBy("feature")
        .agg(
            F.avg("value").alias("centre"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
                "spread"
            ),
            F.array(build_class_stats(0), build_class_stats(1)).alias("classes"),
        )
    )
    return (
        feature_stats.select("feature", "centre", "spread", F.inline("classes"))
        .filter("occurs")
        .selectExpr(
            "feature",
            "label",
            "provider_count",
            "mean_value",
            "if(provider_count = 0, NULL, coalesce(try_divide(mean_value - centre, spread), 0))"
            " AS mean_z",
        )
    )


def compute_box_stats(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact quartiles, 1.5 * IQR whiskers and the outlier count for each group."""
    positions = compute_value_positions(rows, group, value_col)
    quartiles = {f"q{number}": quantile(value_col, number / 4) for number in (1, 2, 3)}
    iqr_margin = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - iqr_margin, F.col("q3") + iqr_margin
    )
    return (
        with_group_totals(positions, group, **quartiles)
        .groupBy(*group)
        .agg(
            F.sum("frequency").alias("count"),
            *(F.min(name).alias(name) for name in quartiles),
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
    )


def compute_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are non-null.

    Pairs are exploded and partially aggregated within the same task, so each task shuffles only
    one row per feature pair.
    """
    names = sorted(features)
    values = F.array(*names).cast("array<double>")
    vectors = rows.select(values.alias("values")).repartition(
        get_shuffle_partitions(rows.sparkSession)
    )
    value_pairs = (
        vectors.select("values", F.posexplode("values").alias("i", "a"))
        .select("i", "a", F.posexplode("values").alias("j", "b"))
        .filter("i < j AND a IS NOT NULL AND b IS NOT NULL")
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = value_pairs.groupBy("i", "j").agg(
        F.count("*").alias("count"), F.when(has_variance, pearson).alias("pearson")
    )
    index_pairs = (
        rows.sparkSession.range(1, len(names), numPartitions=1)
        .selectExpr("int(id) AS j")
        .selectExpr("explode(sequence(0, j - 1)) AS i", "j")
    )
    name_array = F.lit(names)
    return index_pairs.join(correlations, ["i", "j"], "left").select(
        name_array[F.col("i")].alias("feature_a"),
        name_array[F.col("j")].alias("feature_b"),
        fill_null_zero("count").alias("count"),
        F.expr("if(abs(pearson) > 1, sign(pearson), pearson) AS correlation"),
    )
