"""Group near-duplicate documents using circulant MinHash LSH and exact Jaccard verification.

No step compares all pairs in a bucket. Exact duplicates are first collapsed into one node. Each
node is then compared with the leader of each of its buckets, which connects a group of duplicates
in linear work. Nodes that still share a bucket with another component go through an exact prefix
filter on their rarest shingles, leaving only pairs that can reach the threshold. No match within a
bucket is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.corpus import document_key, packed, text_key, unpacked, text_or_empty
from claimrisk.llm.minhash import SimilarityRule
from claimrisk.operators.graph import connected_components
from claimrisk.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from claimrisk.sources.scratch import materialize, short_lived_tables


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_multi_component_groups(df: DataFrame, group_col: str, **aggs) -> DataFrame:
    """Keep the rows of groups that span multiple components, adding each group's ``aggs``."""
    groups = df.groupBy(group_col).agg(
        (F.min("component") != F.max("component")).alias("is_divided"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return lookup_join(df, groups.filter("is_divided").drop("is_divided"), group_col)


@dataclass(frozen=True)
class _ComponentSearch:
    """The stages of one connected-component search and their shared scratch storage."""

    rule: SimilarityRule
    store: Callable[[DataFrame], DataFrame]
    broadcast_bytes: int

    def side(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(self.store(df), self.broadcast_bytes)

    def nodes(self, sketches: DataFrame) -> DataFrame:
        """Create one ``node`` per distinct non-blank text, with its first document's ``key``."""
        by_digest = sketches.filter("size > 0").groupBy("key.digest")
        distinct_texts = by_digest.agg(
            F.min("key.doc_id").alias("doc_id"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        node = F.monotonically_increasing_id().alias("node")
        key = F.struct("doc_id", "digest").alias("key")
        return self.store(distinct_texts.select(node, key, "size", "buckets"))

    def followers(self, nodes: DataFrame) -> DataFrame:
        """Pair the lowest node in each ``bucket`` (its ``leader``) with every other ``node``."""
        members = nodes.select("node", F.explode("buckets").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("members")
        )
        leaders = self.side(buckets.filter("members > 1").drop("members"))
        return self.store(members.join(leaders, "bucket").filter("node != leader"))

    def texts(self, docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
        """Look up the ``text`` of each ``node`` that occurs in ``pairs``."""
        paired_nodes = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("node")
        ).distinct()
        node_keys = self.side(nodes.join(paired_nodes, "node").select("node", "key"))
        node_texts = docs.select(document_key().alias("key"), "text").join(
            node_keys, "key"
        )
        return self.store(node_texts.select("node", "text").dropDuplicates(["node"]))

    def links(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the node pairs whose full shingle sets meet the similarity threshold."""
        left = pairs.toDF("node", "other").distinct().join(texts, "node")
        text_pairs = left.join(texts.toDF("other", "other_text"), "other")
        checked = text_pairs.select(
            "node", "other", self.rule.links("text", "other_text").alias("holds")
        )
        return self.store(checked).filter("holds").drop("holds")

    def rare_postings(self, texts: DataFrame) -> DataFrame:
        """Build the inverted index for prefix and positional filtering (Xiao et al. 2008).

        With every set sorted from rare to frequent, the overlap of two sets is bounded by the
        length of either suffix starting at their first common shingle. Two nodes sharing a
        ``shingle`` therefore need comparing only if each one's ``supply`` is at least the other's
        ``demand``. Boilerplate shared by many unrelated texts sorts last and generates no pairs.
        """
        shingle_sets = texts.select(
            "node", self.rule.shingle_hashes("text").alias("shingles")
        )
        shingles = self.store(shingle_sets).selectExpr(
            "node", "size(shingles) size", "shingles"
        )
        shingles = shingles.selectExpr("node", "size", "explode(shingles) shingle")
        shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
        frequent_first = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        suffix_length = F.row_number().over(frequent_first).cast("bigint")
        percent = self.rule.percent
        demand = F.col("size").cast("bigint") * percent
        supply = suffix_length * (100 + percent) - demand
        postings = shingles.join(self.side(shared_shingles), "shingle").select(
            "shingle", "node", demand.alias("demand"), supply.alias("supply")
        )
        return self.store(
            postings.filter(F.col("supply") * 100 >= F.col("demand") * percent)
        )

    def open_postings(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        """Keep postings that could still merge two components, adding each shingle's ``anchor``."""
        columns = ["supply", "demand", "node", "component"]
        df = _with_component(postings.select("shingle", *columns[:3]), components)
        df = _filter_multi_component_groups(
            df, "shingle", anchor=F.max(F.struct(*columns)), least=F.min("demand")
        )
        return self.store(df.filter("supply >= least AND anchor.supply >= demand"))

    def components(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        followers = self.followers(nodes)
        pairs = self.store(followers.select("node", "leader").distinct())
        texts = self.texts(docs, nodes, pairs)
        components = connected_components(self.links(pairs, texts))

        unresolved = _filter_multi_component_groups(
            _with_component(followers, components), "bucket"
        )
        unresolved = self.side(unresolved.select("node").distinct())
        if unresolved.isEmpty():
            return components
        postings = self.rare_postings(texts.join(unresolved, "node"))
        for generate_candidates in (_anchor_candidates, _non_anchor_candidates):
            postings = self.open_postings(postings, components)
            edges = self.links(
                _filter_feasible_pairs(generate_candidates(postings)), texts
            )
            if not edges.isEmpty():
                components = connected_components(components.union(edges))
        return components


def _anchor_candidates(postings: DataFrame) -> DataFrame:
    """Pair postings with their shingle's most typical node; this resolves most of a large group."""
    return postings.withColumn("partner", F.col("anchor"))


def _non_anchor_candidates(postings: DataFrame) -> DataFrame:
    """Pair postings with nodes outside the anchor's component; every missing edge involves one."""
    non_anchor = postings.filter("component != anchor.component")
    partners = non_anchor.selectExpr(
        "shingle", "struct(supply, demand, node, component) partner"
    )
    return postings.join(partners, "shingle")


def _filter_feasible_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.filter(
        "component != partner.component AND supply >= partner.demand AND partner.supply >= demand"
    ).selectExpr("greatest(node, partner.node)", "least(node, partner.node)")


def _assign_groups(
    docs: DataFrame, rule: SimilarityRule, broadcast_bytes: int
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group representative (``keeper``)."""
    sketch = rule.sketch(text_or_empty()).alias("sketch")
    sketches = docs.select("doc_id", text_key().alias("digest"), sketch)
    sketches = materialize(
        sketches.selectExpr("struct(doc_id, digest) key", "sketch.*"), "signatures"
    )
    with short_lived_tables(docs.sparkSession) as store:
        search = _ComponentSearch(rule, store, broadcast_bytes)
        nodes = search.nodes(sketches)
        labeled_nodes = _with_component(
            nodes.select("node", "key"), search.components(docs, nodes)
        )
        min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        representatives = labeled_nodes.groupBy("component").agg(
            min_key.alias("keeper")
        )
        representatives = lookup_join(
            labeled_nodes, representatives, "component"
        ).select("key.digest", "keeper")
        representatives = materialize(representatives, "keepers")
    assignments = sketches.select("key", "key.digest", "size").join(
        representatives, "digest", "left"
    )
    return assignments.select(
        "key", "size", F.coalesce("keeper", "key").alias("keeper")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the rows with
    that id. A null id is used only if the group has no other. Matching is on text, so a shared id
    does not connect two rows. Null and blank texts match nothing.
    Tables larger than ``broadcast_bytes`` use a shuffle join.
    """
    return _assign_groups(docs, rule, broadcast_bytes).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group.

    Ties on id are broken by text digest. Rows with the same id and text are deduplicated to one.
    """
    key_counts = (
        _assign_groups(docs, rule, broadcast_bytes).groupBy("key", "keeper").count()
    )
    duplicate_keys = key_counts.filter("key != keeper OR count > 1")
    duplicate_keys = materialize(
        duplicate_keys.selectExpr("key", "key = keeper AS stays"), "near-duplicates"
    )
    keyed_docs = packed(docs, key=document_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, broadcast_bytes), "key", "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = keyed_docs.join(
            broadcast_if_small(tied_keys, broadcast_bytes), "key", "left_semi"
        )
        first_row = F.min_by("row", F.col("row").cast("string"))
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(first_row.alias("row"))
        )
    return unpacked(deduplicated)
