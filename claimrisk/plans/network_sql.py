"""DuckDB SQL equivalents of the network analysis jobs."""

from claimrisk.plans.shared_sql import CLAIMS, CLAIMS_WITH_KNOWN_BENEFICIARY

_PROVIDER_PHYSICIANS = f"""(
    SELECT DISTINCT provider, attendingphysician FROM {CLAIMS} WHERE attendingphysician IS NOT NULL
)"""
_LINKS_CTE = f"""
WITH RECURSIVE billing AS (SELECT DISTINCT provider FROM {CLAIMS}),
links AS (
    SELECT a.provider, b.provider AS partner, count(*) AS shared_physicians
    FROM {_PROVIDER_PHYSICIANS} a JOIN {_PROVIDER_PHYSICIANS} b USING (attendingphysician)
    WHERE a.provider != b.provider GROUP BY ALL)
"""

PROVIDER_EDGES_SQL = f"""
SELECT network, provider, neighbour, count(*) AS claims, sum(inpatient)::BIGINT AS inpatient_count
FROM (
    SELECT provider, inpatient, unnest(['physician', 'patient']) AS network,
           unnest([coalesce(attendingphysician, 'None'), beneid]) AS neighbour
    FROM {CLAIMS})
GROUP BY ALL
"""

NETWORK_DEGREES_SQL = f"""
WITH edges AS ({PROVIDER_EDGES_SQL})
SELECT network, 'provider' AS node_type, provider AS node, count(*) AS degree
FROM edges GROUP BY network, provider
UNION ALL
SELECT network, network, neighbour, count(*) FROM edges GROUP BY network, neighbour
"""

CLAIMS_WITH_DEGREES_SQL = f"""
SELECT inpatient, claimid, beneid, provider, attendingphysician,
       count(DISTINCT [attendingphysician]) OVER (PARTITION BY provider) AS attphys_connections,
       count(DISTINCT beneid) OVER (PARTITION BY provider) AS patient_connections
FROM {CLAIMS_WITH_KNOWN_BENEFICIARY}
"""

PROVIDER_OVERLAPS_SQL = f"""{_LINKS_CTE},
sides AS (
    SELECT provider, count(DISTINCT attendingphysician) AS physicians,
           list(DISTINCT beneid) AS patients
    FROM {CLAIMS} GROUP BY provider)
SELECT a.provider AS provider_a, b.provider AS provider_b, shared_physicians,
       shared_physicians / (a.physicians + b.physicians - shared_physicians) AS physician_overlap,
       len(list_intersect(a.patients, b.patients)) AS shared_patients
FROM links JOIN sides a ON a.provider = links.provider JOIN sides b ON b.provider = links.partner
WHERE a.provider < b.provider
"""

PROVIDER_COMPONENTS_SQL = f"""{_LINKS_CTE},
reach(provider, origin) AS (
    SELECT provider, provider FROM billing
    UNION
    SELECT partner, origin FROM reach JOIN links USING (provider) WHERE origin < partner)
SELECT provider, component, count(*) OVER ring AS component_providers,
       count(*) FILTER (potentialfraud = 'Yes') OVER ring AS flagged_providers
FROM (SELECT provider, min(origin) AS component FROM reach GROUP BY provider)
LEFT JOIN providers USING (provider)
WINDOW ring AS (PARTITION BY component)
"""

HOPS_TO_FLAGGED_SQL = f"""{_LINKS_CTE},
reached(provider, hops, nearest_flagged) USING KEY (provider) AS (
    SELECT provider, 0, provider FROM providers WHERE potentialfraud = 'Yes'
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN links USING (provider)
    WHERE partner NOT IN (SELECT provider FROM recurring.reached) GROUP BY partner)
SELECT * FROM billing LEFT JOIN reached USING (provider)
"""
