"""DuckDB reference queries for frequent itemsets and association rules."""

from claimrisk.plans.shared_sql import (
    CLAIMS,
    DIAGNOSIS_FIELDS,
    LABELLED_CLAIMS,
    PHYSICIAN_FIELDS,
    VALID_CLAIMS,
)
from claimrisk.schema import CONDITIONS
from claimrisk.vocabulary import TOP_DIAGNOSES


def _itemsets_cte(baskets_sql: str, min_support: float) -> str:
    """Build the ``frequent`` CTE by counting every non-empty subset of every basket."""
    return f"""
    WITH baskets AS (SELECT list_sort(list_distinct(items)) AS basket FROM ({baskets_sql})),
    subsets AS (
        SELECT list_filter(basket, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS items
        FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)),
    counted AS (
        SELECT items, count(*) AS claims, count(*) / (SELECT count(*) FROM baskets) AS support
        FROM subsets GROUP BY items),
    frequent AS (SELECT * FROM counted WHERE support >= {min_support})
    """


def _association_rules_sql(
    baskets_sql: str, min_support: float, min_confidence: float
) -> str:
    return f"""{_itemsets_cte(baskets_sql, min_support)}
    SELECT array_to_string(a.items, '|') AS antecedent, array_to_string(c.items, '|') AS consequent,
           u.claims, a.support AS antecedent_support, c.support AS consequent_support, u.support,
           u.claims / a.claims AS confidence, confidence / c.support AS lift,
           u.support - a.support * c.support AS leverage,
           (1 - c.support) / nullif(1 - confidence, 0) AS conviction
    FROM frequent u
    JOIN frequent a ON list_has_all(u.items, a.items)
    JOIN frequent c ON c.items = [item FOR item IN u.items IF NOT list_contains(a.items, item)]
    WHERE confidence >= {min_confidence}
    """


_DIAGNOSIS_ITEMSETS_CTE = _itemsets_cte(
    f"SELECT [{DIAGNOSIS_FIELDS}] AS items FROM {CLAIMS}", 0.001
)

DIAGNOSIS_ITEMSETS_SQL = f"""{_DIAGNOSIS_ITEMSETS_CTE}
SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS item_count, claims, support
FROM frequent
"""

FREQUENT_CODE_PAIRS_SQL = f"""{_DIAGNOSIS_ITEMSETS_CTE}
SELECT items[1] AS code_a, items[2] AS code_b, claims AS estimated_claims
FROM frequent WHERE len(items) = 2
"""

DIAGNOSIS_RULES_SQL = _association_rules_sql(
    f"""SELECT [code FOR code IN [{DIAGNOSIS_FIELDS}] IF code IN {TOP_DIAGNOSES}] AS items
    FROM {VALID_CLAIMS}""",
    min_support=0.01,
    min_confidence=0.01,
)

_CONDITION_ITEMS = ", ".join(
    f"CASE {name} WHEN 1 THEN '{name}' END"
    for name in CONDITIONS
    if "diabetes" not in name
)
CONDITION_RULES_SQL = _association_rules_sql(
    f"""SELECT [{_CONDITION_ITEMS}, CASE label WHEN 1 THEN 'potentialfraud' END] AS items
    FROM {LABELLED_CLAIMS} JOIN beneficiaries USING (beneid)""",
    min_support=0.4,
    min_confidence=0.5,
)

PHYSICIAN_RULES_SQL = _association_rules_sql(
    f"""
    WITH claims AS {VALID_CLAIMS},
    common AS (
        SELECT physician
        FROM (SELECT unnest([1, 2, 3]) AS role, unnest([{PHYSICIAN_FIELDS}]) AS physician FROM claims)
        GROUP BY role, physician HAVING 500 * count(*) > (SELECT count(*) FROM claims))
    SELECT list_intersect([{PHYSICIAN_FIELDS}], (SELECT list(physician) FROM common)) AS items FROM claims
    """,
    min_support=0.001,
    min_confidence=0.01,
)
