"""Graph analysis jobs for the provider-physician and provider-patient networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.dataset import Dataset
from claimrisk.operators import graph, network
from claimrisk.operators.profiling import with_group_totals
from claimrisk.sources.warehouse import Warehouse


def provider_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build provider-physician and provider-patient edges, weighted by claim count."""
    return network.build_weighted_edges(Warehouse(spark, tables).claims)


def network_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the degree of every provider, physician and patient node."""
    return network.compute_node_degrees(provider_edges(spark, tables))


def approx_provider_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct patient and physician counts per provider using sketches."""
    return network.estimate_provider_degrees(Warehouse(spark, tables).claims)


def claims_with_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Add the provider's distinct physician and patient counts to claims with a known patient."""
    warehouse = Warehouse(spark, tables)
    claims = Dataset(warehouse.claims, warehouse.beneficiaries).usable(warehouse.claims)
    return network.attach_degrees(
        claims.select(
            "inpatient", "claimid", "beneid", "provider", "attendingphysician"
        )
    )


def providers_sharing_physicians(spark: SparkSession, tables: str) -> DataFrame:
    """Find provider pairs that share physicians and measure their overlap."""
    return network.compute_provider_overlaps(Warehouse(spark, tables).claims)


def provider_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components in the shared-physician graph and count their flagged providers."""
    warehouse = Warehouse(spark, tables)
    components = graph.find_provider_components(warehouse.claims).join(
        warehouse.listed, "provider", "left"
    )
    return with_group_totals(
        components,
        ["component"],
        component_providers=F.count("*"),
        flagged_providers=F.expr("count_if(label = 1)"),
    ).select("provider", "component", "component_providers", "flagged_providers")


def hops_to_flagged_provider(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each provider's distance to the nearest flagged provider in shared-physician hops."""
    warehouse = Warehouse(spark, tables)
    distances = graph.compute_hop_distances(warehouse.claims, warehouse.flagged)
    return distances.withColumnRenamed("nearest", "nearest_flagged")


def provider_network_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each provider's PageRank in the provider-patient network, to within 1%."""
    return graph.compute_provider_centrality(Warehouse(spark, tables).claims)
