"""Frequent itemset and association rule mining over claims.

Both miners take baskets of distinct ``items``, weighted by a ``claims`` count, and return ``items``
(sorted), ``claims`` and ``support``. Identical baskets are merged first, and counting uses a plain
aggregation that can spill to disk. MLlib's FP-growth would instead keep a tree that grows with the
data in each task, and only generates rules with a single-item consequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.sources.scratch import materialize

SEPARATOR = "|"


def _count_baskets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return ``claims`` per distinct basket and the overall total, including empty baskets."""
    grouped = baskets.groupBy(F.sort_array("items").alias("items"))
    basket_counts = materialize(grouped.agg(F.sum("claims").alias("claims")), "baskets")
    return basket_counts, basket_counts.agg(F.sum("claims")).first()[0] or 0


def _filter_by_support(
    candidates: DataFrame, total_claims: int, min_support: float
) -> DataFrame:
    return (
        candidates.groupBy("items")
        .agg(F.sum("claims").alias("claims"))
        .withColumn("support", F.try_divide("claims", F.lit(total_claims)))
        .filter(F.col("support") >= min_support)
    )


def _explode_subsets(df: DataFrame, output_column: str) -> DataFrame:
    """Return one row per non-empty subset of ``items``, including the full set."""
    masks = F.expr("sequence(1L, shiftleft(1L, size(items)) - 1)")
    subset = F.expr("filter(items, (item, index) -> getbit(_mask, index) = 1)")
    non_empty_df = df.filter("size(items) > 0")
    return (
        non_empty_df.withColumn("_mask", F.explode(masks))
        .withColumn(output_column, subset)
        .drop("_mask")
    )


def itemsets_by_level(baskets: DataFrame, min_support: float) -> DataFrame:
    """Mine frequent itemsets with one pass per itemset size (Apriori; Agrawal and Srikant 1994).

    Works for any number of distinct items. Only frequent itemsets are extended, and only with
    frequent items that come later in the same basket.
    """
    basket_counts, total_claims = _count_baskets(baskets)
    candidates = basket_counts.selectExpr(
        "claims", "items AS basket", "posexplode(items) AS (last, item)"
    )
    candidates = candidates.withColumn("items", F.array("item"))
    levels = [
        materialize(
            _filter_by_support(candidates, total_claims, min_support), "itemsets"
        )
    ]
    frequent_items = levels[0].selectExpr("items[0] AS item")
    while not levels[-1].isEmpty():
        candidates = (
            candidates.join(levels[-1], "items", "left_semi")
            .selectExpr(
                "claims",
                "basket",
                "items",
                "last AS after",
                "posexplode(basket) AS (last, item)",
            )
            .filter("last > after")
            .join(frequent_items, "item", "left_semi")
            .withColumn("items", F.array_append("items", F.col("item")))
        )
        levels.append(
            materialize(
                _filter_by_support(candidates, total_claims, min_support), "itemsets"
            )
        )
    return reduce(DataFrame.unionByName, levels)


def itemsets_in_one_pass(baskets: DataFrame, min_support: float) -> DataFrame:
    """Mine frequent itemsets by counting every subset.

    Only suitable for about a dozen distinct items, or for very small baskets.
    """
    basket_counts, total_claims = _count_baskets(baskets)
    subsets = _explode_subsets(basket_counts, "subset").selectExpr(
        "subset AS items", "claims"
    )
    return _filter_by_support(subsets, total_claims, min_support)


def format_itemset(items: Column | str) -> Column:
    """Format a sorted itemset as a delimited string."""
    return F.array_join(items, SEPARATOR)


def build_itemset_report(itemsets: DataFrame) -> DataFrame:
    """Format frequent itemsets for reporting, with their size, claim count and support."""
    return itemsets.select(
        format_itemset("items").alias("itemset"),
        F.size("items").alias("item_count"),
        "claims",
        "support",
    )


def mine_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return all association rules that meet ``min_confidence``, with their metrics.

    ``itemsets`` is read three times, so it should be materialized.
    """
    rules = (
        _explode_subsets(itemsets, "antecedent")
        .withColumn("consequent", F.array_except("items", "antecedent"))
        .filter("size(consequent) > 0")
    )
    for side in ("antecedent", "consequent"):
        side_counts = itemsets.selectExpr(
            f"items AS {side}", f"claims AS {side}_claims", f"support AS {side}_support"
        )
        rules = rules.join(side_counts, side)
    return (
        rules.withColumn("confidence", F.col("claims") / F.col("antecedent_claims"))
        .filter(F.col("confidence") >= min_confidence)
        .select(
            format_itemset("antecedent").alias("antecedent"),
            format_itemset("consequent").alias("consequent"),
            "claims",
            "antecedent_support",
            "consequent_support",
            "support",
            "confidence",
            F.expr("confidence / consequent_support AS lift"),
            F.expr("support - antecedent_support * consequent_support AS leverage"),
            F.expr("try_divide(1 - consequent_support, 1 - confidence) AS conviction"),
        )
    )


def find_frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return frequent item pairs as ``item_a``, ``item_b`` and ``claims``, using two scans.

    Only pairs of frequent items are counted. ``min_support`` bounds their number, so tasks shuffle
    a bounded number of partial counts and never the baskets. The counts are exact.
    """
    is_frequent = (
        F.try_divide("claims", baskets.agg(F.sum("claims")).scalar()) >= min_support
    )
    items = baskets.selectExpr("explode(items) AS item", "claims").groupBy("item")
    items = materialize(
        items.agg(F.sum("claims").alias("claims")).filter(is_frequent), "items"
    )
    pairs = baskets
    for side in ("item_a", "item_b"):
        pairs = pairs.withColumn(side, F.explode("items"))
        pairs = pairs.join(items.selectExpr(f"item AS {side}"), side, "left_semi")
    grouped_pairs = pairs.filter("item_a < item_b").groupBy("item_a", "item_b")
    return grouped_pairs.agg(F.sum("claims").alias("claims")).filter(is_frequent)
