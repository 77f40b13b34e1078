"""Provider-physician and provider-patient bipartite graphs built from claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.recode import fill_null_token, fill_null_zero
from claimrisk.operators.joins import lookup_join
from claimrisk.session import get_shuffle_partitions
from claimrisk.sources.scratch import materialize

# 4,096 buckets per sketch give a standard error of about 1.6%.
_SKETCH_BITS = 12


def _links(claims: DataFrame) -> DataFrame:
    """Unpivot each claim into two rows, one for its ``neighbour`` in each ``network``."""
    return claims.selectExpr(
        "*",
        "stack(2, 'physician', attendingphysician, 'patient', beneid) AS (network, neighbour)",
    )


def build_weighted_edges(claims: DataFrame) -> DataFrame:
    """Build both networks' edges, weighted by claim count. Null physicians map to ``None``."""
    return (
        _links(claims)
        .groupBy("network", "provider", fill_null_token("neighbour").alias("neighbour"))
        .agg(F.count("*").alias("claims"), F.sum("inpatient").alias("inpatient_count"))
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Compute the degree of every node on both sides of the ``build_weighted_edges`` output."""
    endpoints = edges.selectExpr(
        "network",
        "stack(2, 'provider', provider, network, neighbour) AS (node_type, node)",
    )
    return endpoints.groupBy("network", "node_type", "node").agg(
        F.count("*").alias("degree")
    )


def compute_provider_degrees(
    claims: DataFrame, count_missing: bool = True
) -> DataFrame:
    """Each provider's distinct attending physicians and patients.

    With ``count_missing``, all claims without an attending physician count as one more physician.
    """
    links = _links(claims).select("provider", "network", "neighbour")
    if not count_missing:
        links = links.filter("neighbour IS NOT NULL")
    return (
        links.distinct()
        .groupBy("provider")
        .agg(
            F.count_if(F.col("network") == "physician").alias("attphys_connections"),
            F.count_if(F.col("network") == "patient").alias("patient_connections"),
        )
    )


def estimate_provider_degrees(claims: DataFrame) -> DataFrame:
    """Approximate ``compute_provider_degrees`` with HyperLogLog sketches.

    Requires a single shuffle whose size per provider is bounded.
    """

    def approx_distinct(column: str):
        # Hash first so that the sketch also counts nulls and empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)
        return F.least(F.hll_sketch_estimate(sketch), F.count("*"))

    return claims.groupBy("provider").agg(
        F.count("*").alias("claims"),
        approx_distinct("beneid").alias("patient_connections"),
        approx_distinct("attendingphysician").alias("attphys_connections"),
    )


def attach_degrees(claims: DataFrame) -> DataFrame:
    """Join each provider's degrees onto its claims."""
    return lookup_join(claims, compute_provider_degrees(claims), "provider").select(
        *claims.columns, "attphys_connections", "patient_connections"
    )


def get_attending_staff(claims: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``provider`` and non-null attending ``physician``."""
    with_physician = claims.filter("attendingphysician IS NOT NULL")
    return with_physician.selectExpr(
        "provider", "attendingphysician AS physician"
    ).distinct()


def get_shared_staff(staff: DataFrame) -> DataFrame:
    """Filter ``get_attending_staff`` rows to multi-provider physicians and add provider counts."""
    shared = (
        staff.groupBy("physician")
        .agg(F.count("*").alias("providers"))
        .filter("providers > 1")
    )
    return lookup_join(staff, shared, "physician")


def _find_linked_pairs(staff: DataFrame, tile_size: int) -> DataFrame:
    """Find provider pairs that share physicians and count the physicians they share.

    Only pairs that appear in the result are generated. To mitigate skew, each physician's providers
    are hashed into buckets of about ``tile_size``. Each bucket pair (a tile) has its own join key,
    which spreads the self-join for a high-degree physician across many tasks.
    """
    num_buckets = F.ceil(F.col("providers") / tile_size)
    salted = get_shared_staff(staff).select(
        "physician",
        "provider",
        F.pmod(F.xxhash64("provider"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )
    join_keys = ["physician", "band_a", "band_b"]
    left = salted.selectExpr(
        "physician", "provider provider_a", "own band_a", "other band_b"
    )
    right = salted.selectExpr(
        "physician", "provider provider_b", "other band_a", "own band_b"
    )
    # Tiles are small before the join, so fix the partition count to stop AQE from coalescing them.
    return (
        left.repartition(get_shuffle_partitions(staff.sparkSession), *join_keys)
        .join(right, join_keys)
        .filter("provider_a < provider_b")
        .groupBy("provider_a", "provider_b")
        .agg(F.count("*").alias("shared_physicians"))
    )


def _find_candidate_patients(links: DataFrame, staff: DataFrame) -> DataFrame:
    """Prune provider-patient links to those that can contribute to a pair's patient overlap.

    Keeps providers that have a shared physician, and patients seen by more than one of them.
    """
    visits = links.filter("network = 'patient'").selectExpr(
        "provider", "neighbour AS beneid"
    )
    visits = lookup_join(
        visits, get_shared_staff(staff).select("provider").distinct(), "provider"
    )
    shared_patients = visits.groupBy("beneid").count().filter("count > 1")
    return lookup_join(visits, shared_patients, "beneid", "left_semi")


def compute_provider_overlaps(claims: DataFrame, tile_size: int = 1000) -> DataFrame:
    """Providers with an attending physician in common, and how far staff and patients overlap."""
    non_null = _links(claims).filter("neighbour IS NOT NULL")
    links = materialize(
        non_null.select("provider", "network", "neighbour").distinct(), "links"
    )
    staff = links.filter("network = 'physician'").selectExpr(
        "provider", "neighbour AS physician"
    )
    patients = materialize(_find_candidate_patients(links, staff), "shared-patients")
    provider_counts = (
        staff.unionByName(patients, allowMissingColumns=True)
        .groupBy("provider")
        .agg(
            F.count("physician").alias("physicians"),
            F.count("beneid").alias("patients"),
        )
    )

    pairs = _find_linked_pairs(staff, tile_size)
    for side in "ab":
        side_counts = provider_counts.toDF(
            *(f"{name}_{side}" for name in provider_counts.columns)
        )
        pairs = lookup_join(pairs, side_counts, f"provider_{side}")
    pairs = materialize(pairs, "provider-pairs")

    # Expand the smaller patient set of each pair and semi-join it against the larger one. Salt
    # large sets to spread the join across many tasks.
    num_salts_sql = f"ceil(least(patients_a, patients_b) / {tile_size})"
    salted_pairs = pairs.selectExpr(
        "provider_a",
        "provider_b",
        "if(patients_a <= patients_b, provider_a, provider_b) AS provider",
        "if(patients_a <= patients_b, provider_b, provider_a) AS partner",
        f"explode(sequence(0, greatest({num_salts_sql} - 1, 0))) AS lane",
    )
    salted_patients = lookup_join(patients, provider_counts, "provider").selectExpr(
        "provider",
        "beneid",
        f"pmod(xxhash64(beneid), ceil(patients / {tile_size})) AS lane",
    )
    shared_patient_counts = (
        salted_pairs.repartition(
            get_shuffle_partitions(claims.sparkSession), "provider", "lane"
        )
        .join(salted_patients, ["provider", "lane"])
        .join(
            patients.withColumnRenamed("provider", "partner"),
            ["partner", "beneid"],
            "left_semi",
        )
        .groupBy("provider_a", "provider_b")
        .agg(F.count("*").alias("shared_patients"))
    )
    union_size = (
        F.col("physicians_a") + F.col("physicians_b") - F.col("shared_physicians")
    )
    return pairs.join(
        shared_patient_counts, ["provider_a", "provider_b"], "left"
    ).select(
        "provider_a",
        "provider_b",
        "shared_physicians",
        (F.col("shared_physicians") / union_size).alias("physician_overlap"),
        fill_null_zero("shared_patients").alias("shared_patients"),
    )
