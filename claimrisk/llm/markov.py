"""Score texts under two character n-gram language models, using only DataFrame expressions.

Each model predicts a character from up to ``order`` preceding characters. Witten-Bell smoothing
(1991) interpolates all shorter contexts, giving more weight to frequent contexts with few distinct
successors. The effective order therefore varies from one character to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from claimrisk.sources.scratch import materialize

_LABELS = (0, 1)
_OPENING, _CLOSING = "\x02", "\x03"

# Uniform base probability of a character when the model has no observations.
_UNSEEN_PROBABILITY = 1 / 256


def _explode_ngrams(order: int) -> Column:
    """Emit one row per character of ``text`` and its end marker, with the preceding context."""
    padded = F.concat(F.lit(_OPENING * order), "text", F.lit(_CLOSING))
    # Unlike ``substring``, a regex does not rescan the text from the start for every position.
    grams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return F.explode_outer(grams).alias("gram")


def _probability(label: int) -> str:
    count, total, types = (
        f"level.{name}_{label}" for name in ("seen", "total", "kinds")
    )
    smoothed = (
        f"if({total} > 0, ({count} + {types} * shorter) / ({total} + {types}), shorter)"
    )
    return f"aggregate(levels, {_UNSEEN_PROBABILITY}D, (shorter, level) -> {smoothed})"


def compute_ngram_log_ratios(texts: DataFrame, order: int) -> DataFrame:
    """Return each ``gram`` with the log ``ratio`` of its probabilities under labels 1 and 0."""
    label_counts = (
        F.count_if(F.col("label") == label).alias(f"seen_{label}") for label in _LABELS
    )
    grams = (
        texts.select("label", _explode_ngrams(order)).groupBy("gram").agg(*label_counts)
    )
    grams = materialize(grams, "grams")
    suffixes = grams.selectExpr(
        "*", f"explode(sequence(1, {order + 1})) AS size"
    ).selectExpr(
        "*",
        "right(gram, size) AS ending",
        "left(right(gram, size), size - 1) AS context",
    )
    suffix_counts = suffixes.groupBy("context", "ending").agg(
        *(F.sum(f"seen_{label}").alias(f"seen_{label}") for label in _LABELS)
    )
    # A context has at most one row per character, so window partitions are bounded in size.
    by_context = Window.partitionBy("context")
    suffix_stats = suffix_counts.select(
        "*",
        *(F.sum(f"seen_{n}").over(by_context).alias(f"total_{n}") for n in _LABELS),
        *(
            F.count_if(F.col(f"seen_{n}") > 0).over(by_context).alias(f"kinds_{n}")
            for n in _LABELS
        ),
    ).drop("context")
    levels = F.sort_array(F.collect_list(F.struct("size", *suffix_stats.columns)))
    return (
        lookup_join(suffixes.select("gram", "size", "ending"), suffix_stats, "ending")
        .groupBy("gram")
        .agg(levels.alias("levels"))
        .selectExpr("gram", f"ln({_probability(1)} / {_probability(0)}) AS ratio")
    )


def compute_log_likelihood_ratios(
    texts: DataFrame, order: int, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with ``ratio``, the per-character log-likelihood ratio of label 1 to 0.

    ``texts`` must be materialized, and its other columns must uniquely identify each row. The
    models are fitted on all rows with a ``label``; unlabeled rows are only scored.
    """
    ratios = broadcast_if_small(
        materialize(compute_ngram_log_ratios(texts, order), "ratios"), broadcast_bytes
    )
    key_cols = [name for name in texts.columns if name != "text"]
    # Integer sums are order-independent, so scores cannot depend on partitioning.
    mean = F.expr("sum(bigint(rint(ratio * 1e8))) / count(*) / 1e8 AS ratio")
    return (
        texts.select(*key_cols, _explode_ngrams(order))
        .join(ratios, "gram")
        .groupBy(*key_cols)
        .agg(mean)
    )
