"""Splits, folds and bootstrap samples of exact size.

Assignments depend only on the seed and row keys, so they are deterministic regardless of row
order, cluster size or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED, random_index, random_long
from claimrisk.operators.ranking import with_random_rank, with_rank
from claimrisk.session import get_shuffle_partitions

KEY = "provider"

# Filters for the train and test subsets of a ``holdout`` split.
TRAIN = "subset = 'train'"
TEST = "subset = 'test'"

_DRAWS_PER_CHUNK = 10_000


def _rank_randomly(
    df: DataFrame, group_cols: Sequence[str], seed: int, purpose: str, key: str
) -> DataFrame:
    return with_random_rank(
        df, group_cols, random_long(seed, purpose, *group_cols, key), key
    )


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row counts for ``label`` 0 and 1."""
    counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    return dict(enumerate(counts))


def holdout(
    df: DataFrame,
    test_fraction: float = 0.3,
    stratified: bool = True,
    seed: int = DEFAULT_SEED,
    name: str = "subset",
    key: str = KEY,
) -> DataFrame:
    """Assign ``test_fraction`` of the rows, rounded up, to test and the rest to train.

    If ``stratified``, the fraction is applied to each label separately.
    """
    if not 0 <= test_fraction <= 1:
        raise InputError(f"the test share must lie from 0 to 1, not {test_fraction}")
    ratio = Fraction(test_fraction).limit_denominator(1_000_000)
    is_test = (F.col("rank") - 1) * ratio.denominator < F.col(
        "rank_total"
    ) * ratio.numerator
    ranked = _rank_randomly(
        df, ["label"] if stratified else [], seed, f"holdout/{ratio}", key
    )
    return ranked.select(
        *df.columns, F.when(is_test, "test").otherwise("train").alias(name)
    )


def stratified_sample(
    df: DataFrame, sizes: Mapping[int, int], seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Sample ``sizes[label]`` rows without replacement for each of labels 0 and 1."""
    ranked = _rank_randomly(df, ["label"], seed, "sample", key)
    return ranked.filter(f"rank <= if(label = 1, {sizes[1]}, {sizes[0]})").select(
        *df.columns
    )


def _require_folds(num_folds: int) -> None:
    if num_folds < 2:
        raise InputError(f"at least two folds are needed, not {num_folds}")


def assign_contiguous_folds(
    df: DataFrame, num_folds: int, name: str = "fold", key: str = KEY
) -> DataFrame:
    """Assign rows to contiguous folds in key order, spreading any remainder over the first folds."""
    _require_folds(num_folds)
    fold_size = f"(rank_total div {num_folds})"
    remainder = f"(rank_total % {num_folds})"
    fold = F.expr(
        f"if(rank <= {remainder} * ({fold_size} + 1),"
        f" (rank - 1) div ({fold_size} + 1), (rank - 1 - {remainder}) div greatest({fold_size}, 1))"
    )
    return with_rank(df, [], [key]).select(*df.columns, fold.cast("int").alias(name))


def assign_repeated_folds(
    df: DataFrame,
    num_folds: int,
    num_repeats: int,
    stratified: bool = True,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Replicate each row per ``repeat_no`` and assign it a random ``fold`` in each repeat.

    Fold sizes differ by at most one: within each label if ``stratified``, otherwise overall.
    """
    _require_folds(num_folds)
    if num_repeats < 1:
        raise InputError(f"at least one repeat is needed, not {num_repeats}")
    repeated = df.select(
        F.explode(F.lit(list(range(num_repeats)))).alias("repeat_no"), "*"
    )
    group_cols = ["repeat_no", "label"] if stratified else ["repeat_no"]
    fold = ((F.col("rank") - 1) % num_folds).cast("int")
    ranked = _rank_randomly(repeated, group_cols, seed, "folds", key)
    return ranked.select(*repeated.columns, fold.alias("fold"))


def assign_shuffled_folds(
    df: DataFrame,
    num_folds: int,
    stratified: bool = True,
    seed: int = DEFAULT_SEED,
    name: str = "fold",
    key: str = KEY,
) -> DataFrame:
    """Assign each row to one random fold; see ``assign_repeated_folds``."""
    assigned = assign_repeated_folds(df, num_folds, 1, stratified, seed, key)
    return assigned.drop("repeat_no").withColumnRenamed("fold", name)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], key: str = KEY
) -> DataFrame:
    """Add ``rank``, 1 to ``rank_total`` within each group, so that rows can be sampled by index."""
    return _rank_randomly(df, group_cols, 0, "numbering", key)


def _sample_ranks(
    df: DataFrame, group_cols: Sequence[str], draws: int, bags: int, seed: int
) -> DataFrame:
    """Sample a row ``rank`` uniformly for each group, ``bag`` and ``draw_no``."""
    if bags < 1 or draws < 0:
        raise InputError("at least one bag is needed, and draws cannot be negative")
    # Generate each group's draws in chunks to distribute the work across the cluster.
    chunks = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("members"))
        .filter((F.col("members") > 0) & F.lit(draws > 0))
        .selectExpr("*", f"explode(sequence(0, {bags - 1})) AS bag")
        .selectExpr(
            "*", f"explode(sequence(1L, {max(draws, 1)}L, {_DRAWS_PER_CHUNK})) AS first"
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    draw_numbers = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_DRAWS_PER_CHUNK - 1}, {draws}))) AS draw_no",
    )
    rank = (
        random_index(F.col("members"), seed, "bootstrap", *group_cols, "bag", "draw_no")
        + 1
    )
    return draw_numbers.select(*group_cols, "bag", "draw_no", rank.alias("rank"))


def bootstrap(
    df: DataFrame,
    group_cols: Sequence[str],
    draws: int,
    bags: int = 1,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Sample ``draws`` rows with replacement per group and ``bag``, numbered by ``draw_no``."""
    sampled_ranks = _sample_ranks(df, group_cols, draws, bags, seed)
    sampled = sampled_ranks.join(
        with_row_number(df, group_cols, key), [*group_cols, "rank"]
    )
    return sampled.select("bag", "draw_no", *df.columns)


def with_bags(
    df: DataFrame,
    group_cols: Sequence[str],
    draws: int,
    bags: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``bootstrap`` sample without duplicating rows; ``bags`` has a bag ID per draw."""
    draws_by_rank = _sample_ranks(df, group_cols, draws, bags, seed).groupBy(
        *group_cols, "rank"
    )
    bag_ids = draws_by_rank.agg(F.collect_list("bag").alias("bags"))
    return (
        with_row_number(df, group_cols)
        .join(bag_ids, [*group_cols, "rank"])
        .select(*df.columns, "bags")
    )


def sample_balanced_bags(
    df: DataFrame, bags: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build balanced bootstrap bags, sampling each label to the size of the minority class."""
    return bootstrap(df, ["label"], min(count_by_class(df).values()), bags, seed)
