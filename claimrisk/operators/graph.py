"""Iterative graph algorithms on claim networks. Each iteration is materialized before the next."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.operators.joins import lookup_join
from claimrisk.operators.network import get_attending_staff, get_shared_staff
from claimrisk.sources.scratch import make_iteration_materializer, materialize

logger = logging.getLogger(__name__)

_HOPS_BETWEEN_TRIMS = 3
_HOPS_BEFORE_SHORTCUTS = 4 * _HOPS_BETWEEN_TRIMS
# Each level contracts a third of every chain, so this is enough to collapse any realistic chain.
_SHORTCUT_LEVELS = 60
# Approximate maximum number of claims represented by one adjacency list row.
_MAX_ADJACENCY_LENGTH = 2_000


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _run_star_steps(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on links from ``child`` to a lower ``parent``."""
    grandparents = _get_min_parents(links).withColumnRenamed("child", "parent")
    large_star = lookup_join(links, grandparents, "parent", "left").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )
    return (
        lookup_join(large_star, _get_min_parents(large_star), "child")
        .selectExpr("if(parent = lowest, child, parent) AS child", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    nodes = links.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    roles = nodes.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_child").alias("child")
    )
    return roles.filter("child AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list.

    A component is identified by its lowest node, which is omitted from the output. Alternating star
    steps (Kiveris et al. 2014) flatten even long chains in a logarithmic number of iterations.
    """
    checkpoint = make_iteration_materializer(edges.sparkSession, "component-links")
    node_cols = edges.columns
    links = edges.select(
        F.greatest(*node_cols).alias("child"), F.least(*node_cols).alias("parent")
    )
    links = checkpoint(links.filter("child != parent").distinct())
    for step in itertools.count():
        if _is_star_forest(links):
            logger.info("components settled after %d steps", step)
            return links.toDF("node", "component")
        links = checkpoint(_run_star_steps(links))


def _assign_components(staff: DataFrame, providers: DataFrame) -> DataFrame:
    hubs = staff.groupBy("physician").agg(F.min("provider").alias("hub"))
    roots = connected_components(
        lookup_join(staff, hubs, "physician").select("provider", "hub")
    )
    return providers.join(
        roots.withColumnRenamed("node", "provider"), "provider", "left"
    ).select("provider", F.coalesce("component", "provider").alias("component"))


def find_provider_components(claims: DataFrame) -> DataFrame:
    """Find each provider's ``component``: the lowest provider id reachable via shared physicians.

    Each physician's providers are linked to the one with the lowest id rather than pairwise.
    """
    return _assign_components(
        get_attending_staff(claims), claims.select("provider").distinct()
    )


def _get_candidate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate ``labels`` across one edge and return the minimum label for each node reached."""
    label = F.expr("struct(label.length + length AS length, label.source)")
    reached = lookup_join(edges, labels, "node").groupBy(F.col("other").alias("node"))
    return reached.agg(F.min(label).alias("label"))


def _relax_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate new labels across two edges (one hop) and mark improved labels as ``is_new``."""
    neighbours = _get_candidate_labels(edges, labels.filter("is_new"))
    candidates = neighbours.union(_get_candidate_labels(edges, neighbours)).selectExpr(
        "*", "true AS is_new"
    )
    combined = candidates.union(labels.withColumn("is_new", F.lit(False)))
    best = combined.groupBy("node").agg(
        F.min(F.struct("label", "is_new")).alias("best")
    )
    return best.select("node", "best.*")


def _exclude_nodes(edges: DataFrame, nodes: DataFrame, *node_cols: str) -> DataFrame:
    filtered = edges
    for node_col in node_cols:
        filtered = filtered.join(
            nodes.select(F.col("node").alias(node_col)), node_col, "left_anti"
        )
    return filtered.select(edges.columns)


def _find_contractible_nodes(edges: DataFrame, level: int) -> DataFrame:
    """Return an independent set of nodes with at most two neighbours, ``a`` and ``b``."""
    edge = F.struct("other", "length")
    nodes = edges.groupBy("node").agg(
        F.min(edge).alias("a"), F.max(edge).alias("b"), F.count("*").alias("degree")
    )
    candidates = nodes.filter("degree <= 2").drop("degree")
    excluded = candidates.selectExpr(
        "node AS rival", "explode(array(a.other, b.other)) AS node"
    ).filter(f"xxhash64(rival, {level}) <= xxhash64(node, {level})")
    return candidates.join(excluded, "node", "left_anti")


def _build_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges by repeatedly contracting nodes of degree <= 2 (Miller and Reif 1985).

    Each shortcut has the length of the path it bypasses, so distances are preserved while a chain
    can be traversed in a logarithmic number of steps.
    """
    checkpoint = make_iteration_materializer(edges.sparkSession, "contracted-links")
    for level in range(_SHORTCUT_LEVELS):
        contracted_nodes = materialize(
            _find_contractible_nodes(edges, level), "bypassed"
        )
        if contracted_nodes.isEmpty():
            return
        shortcuts = contracted_nodes.filter("a != b").selectExpr(
            "stack(2, a.other, b.other, b.other, a.other) AS (node, other)",
            "a.length + b.length AS length",
        )
        yield shortcuts
        remaining = _exclude_nodes(edges, contracted_nodes, "node", "other").union(
            shortcuts
        )
        edges = checkpoint(
            remaining.groupBy("node", "other").agg(F.min("length").alias("length"))
        )


def compute_hop_distances(claims: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each provider's distance in ``hops`` to the ``nearest`` source via shared physicians.

    Ties go to the lowest source id, and both columns are null for unreachable providers. Labels
    propagate from all sources at once until convergence. Edges into settled nodes are pruned
    periodically, and shortcut edges are added for chains that remain after the initial hops.
    """
    spark = claims.sparkSession
    checkpoint_edges, checkpoint_labels = (
        make_iteration_materializer(spark, name) for name in ("hop-links", "hops")
    )
    staff = get_shared_staff(get_attending_staff(claims))
    staff = staff.selectExpr("'p' || provider AS p", "'d' || physician AS d")
    edges = checkpoint_edges(
        staff.selectExpr("stack(2, p, d, d, p) AS (node, other)", "1 AS length")
    )
    labels = sources.selectExpr(
        "'p' || provider AS node",
        "struct(0 AS length, provider AS source) AS label",
        "true is_new",
    )
    for hop in itertools.count(1):
        labels = checkpoint_labels(_relax_edges(edges, labels))
        if labels.filter("is_new").isEmpty():
            break
        if hop % _HOPS_BETWEEN_TRIMS == 0:
            settled = labels.filter(f"label.length <= {2 * hop}")
            edges = checkpoint_edges(_exclude_nodes(edges, settled, "other"))
        if hop == _HOPS_BEFORE_SHORTCUTS:
            shortcuts = _build_shortcuts(_exclude_nodes(edges, settled, "node"))
            edges = checkpoint_edges(
                reduce(DataFrame.union, shortcuts, edges).hint("rebalance")
            )
    logger.info("the search ended after %d steps", hop)
    distances = labels.filter("startswith(node, 'p')").selectExpr(
        "substr(node, 2) AS provider",
        "int(label.length / 2) AS hops",
        "label.source AS nearest",
    )
    return claims.select("provider").distinct().join(distances, "provider", "left")


def _build_adjacency_lists(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Materialize each node's neighbours (``others``) and ``weights``, salting hubs across rows."""
    salt = F.expr(
        f"pmod(xxhash64({dst}_no), ceil({src}_claims / {_MAX_ADJACENCY_LENGTH}))"
    )
    adjacency = links.groupBy(f"{src}_no", f"{src}_claims", salt).agg(
        F.expr(f"sort_array(collect_list(struct({dst}_no AS other, weight))) AS links")
    )
    columns = (
        f"{src}_no",
        f"{src}_claims",
        "links.other AS others",
        "links.weight AS weights",
    )
    return materialize(adjacency.selectExpr(*columns), f"{src}-lists")


def _sum_inflows(adjacency: DataFrame, per_claim: Column, dst_col: str) -> DataFrame:
    """Compute each destination node's ``inflow``: the sum of ``per_claim`` times edge weight."""
    contribs = adjacency.select(
        per_claim.alias("per_claim"), F.inline(F.arrays_zip("others", "weights"))
    )
    inflow = F.expr("sum(weights * per_claim) AS inflow")
    return contribs.groupBy(F.col("others").alias(dst_col)).agg(inflow)


def _run_pagerank_step(
    provider_adjacency: DataFrame,
    patient_adjacency: DataFrame,
    ranks: DataFrame,
    damping: float,
) -> DataFrame:
    """Propagate each provider's ``value`` to its patients and back to compute ``next_value``."""
    # Hint a shuffle hash join: the adjacency lists compress so well that Spark might otherwise
    # rebroadcast them on every iteration.
    values = ranks.select("provider_no", "value").hint("shuffle_hash")
    senders = provider_adjacency.join(values, "provider_no")
    patient_inflows = _sum_inflows(
        senders, F.expr("value / provider_claims"), "patient_no"
    )
    per_claim = ((1 - damping) + damping * F.col("inflow")) / F.col("patient_claims")
    senders = lookup_join(
        patient_adjacency, patient_inflows.hint("shuffle_hash"), "patient_no"
    )
    provider_inflows = _sum_inflows(senders, per_claim, "provider_no").hint(
        "shuffle_hash"
    )
    self_inflow = (1 - damping) * F.col("own_patients") + damping * F.expr(
        "own_claims * value / claims"
    )
    next_value = (1 - damping) + damping * (
        self_inflow + F.coalesce("inflow", F.lit(0))
    )
    ranks = ranks.join(provider_inflows, "provider_no", "left")
    return ranks.withColumn("next_value", next_value).drop("inflow")


def compute_provider_centrality(
    claims: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute provider PageRank on the claim-weighted provider-patient graph.

    Ranks average 1 across providers and patients combined. A provider's ``floor`` is the rank it
    would receive if all provider ranks were 0. Once no rank changes by more than ``tolerance`` x
    floor, every rank is provably within ``tolerance`` of its true value. Chebyshev acceleration
    (Golub and Varga 1961) converges in about a third as many steps as plain power iteration.

    Each iteration shuffles numeric indices and adjacency lists rather than edges with their
    original ids. Patients with a single provider return all their rank to it, so they are excluded
    from propagation.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise InputError(
            "damping must lie between 0 and 1 and tolerance must be at least 1e-9"
        )
    edges = claims.groupBy("provider", "beneid").agg(F.count("*").alias("weight"))
    edges = materialize(edges, "patient-edges")

    contraction = damping**2
    patients = edges.groupBy("beneid").agg(
        F.sum("weight").alias("all_claims"),
        F.expr("sum(weight) FILTER (WHERE provider IS NOT NULL) AS patient_claims"),
    )
    # Generated ids depend on partitioning, so materialize them before use.
    node_id = F.monotonically_increasing_id()
    patients = materialize(patients.withColumn("patient_no", node_id), "patients")
    links = edges.filter("provider IS NOT NULL").join(patients, "beneid").drop("beneid")
    links = materialize(links, "patient-links")
    floor = (1 - damping) * (1 + damping * F.sum(F.col("weight") / F.col("all_claims")))
    providers = links.groupBy("provider").agg(
        F.sum("weight").alias("claims"),
        floor.alias("floor"),
        F.expr("count_if(weight = patient_claims) AS own_patients"),
        F.expr("sum(if(weight = patient_claims, weight, 0)) AS own_claims"),
    )
    providers = materialize(providers.withColumn("provider_no", node_id), "providers")
    provider_lookup = providers.selectExpr(
        "provider", "provider_no", "claims AS provider_claims"
    )
    shared_links = links.filter("weight < patient_claims").join(
        provider_lookup, "provider"
    )
    shared_links = materialize(
        shared_links.drop("provider", "all_claims"), "shared-links"
    )
    provider_adjacency = _build_adjacency_lists(shared_links, "provider", "patient")
    patient_adjacency = _build_adjacency_lists(shared_links, "patient", "provider")

    initial_rank = F.col("floor") / (1 - contraction)
    checkpoint = make_iteration_materializer(claims.sparkSession, "centrality")
    ranks = providers.drop("provider").withColumns(
        {"value": initial_rank, "previous": initial_rank}
    )

    residual = F.col("next_value") - F.col("value")
    step_size = 2 / (2 - contraction)
    radius = contraction / (2 - contraction)
    momentum = 1.0
    for step in itertools.count():
        ranks = checkpoint(
            _run_pagerank_step(provider_adjacency, patient_adjacency, ranks, damping)
        )
        if ranks.filter(F.abs(residual) > tolerance * F.col("floor")).isEmpty():
            logger.info("centrality settled after %d steps", step + 1)
            provider_ranks = ranks.join(provider_lookup, "provider_no")
            return provider_ranks.selectExpr(
                "provider", "claims", "next_value AS centrality"
            )
        update = F.col("value") + step_size * residual - F.col("previous")
        ranks = ranks.withColumns(
            {"value": F.col("previous") + momentum * update, "previous": F.col("value")}
        ).drop("next_value")
        momentum = 1 / (1 - radius**2 * (momentum if step else 2) / 4)
