"""DuckDB reference queries for standardized features and nearest-neighbour classification."""

from claimrisk.plans.features_sql import PROVIDER_FEATURES_SQL
from claimrisk.plans.shared_sql import LISTED_PROVIDERS
from claimrisk.vocabulary import FEATURES


def _z_score_sql(column: str) -> str:
    def labelled_agg_sql(agg_function: str) -> str:
        return (
            f"{agg_function}(coalesce({column}, 0)) FILTER (label IS NOT NULL) OVER ()"
        )

    return f"""
        CASE WHEN {labelled_agg_sql("min")} < {labelled_agg_sql("max")}
             THEN (coalesce({column}, 0) - {labelled_agg_sql("avg")}) / {labelled_agg_sql("stddev_pop")}
             ELSE 0 END AS {column}"""


STANDARDIZED_FEATURES_SQL = f"""
SELECT provider, label, {", ".join(_z_score_sql(name) for name in FEATURES)}
FROM ({PROVIDER_FEATURES_SQL}) JOIN {LISTED_PROVIDERS} USING (provider)
"""

NEIGHBOUR_VOTES_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT provider, label, [{", ".join(FEATURES)}] AS vector FROM ({STANDARDIZED_FEATURES_SQL})),
nearest AS (
    SELECT q.provider, p.label, list_distance(q.vector, p.vector) AS distance
    FROM points q JOIN points p ON q.label IS NULL AND p.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.provider ORDER BY distance, p.provider) <= 5)
SELECT provider, count(*)::INT AS neighbours, sum(label)::INT AS positive_votes,
       (avg(label) > 0.5)::INT AS prediction, max(distance) AS farthest_distance
FROM nearest GROUP BY provider
"""
