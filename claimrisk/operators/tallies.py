"""Incremental aggregates for provider features, supporting claim inserts and retractions.

Input claims carry a ``sign``: 1 for an insert and -1 for a retraction. Sums are stored as integers,
so retractions introduce no rounding error. Connection and duplicate counts are not additive, so
they are derived from tallies: the claim count for each link and each signature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.schema import ANNUAL_AMOUNT_COLUMNS, DEDUCTIBLE, REIMBURSED
from claimrisk.vocabulary import (
    DEFAULT_VOCABULARY,
    DEGREE_FEATURES,
    FEATURES,
    MEAN_FEATURES,
)

TALLY_KEY = ("kind", "provider", "item")

_AMOUNTS = (REIMBURSED, DEDUCTIBLE, *ANNUAL_AMOUNT_COLUMNS)
_COUNT_FEATURES = [
    name for name in DEFAULT_VOCABULARY.sum_features if name != "duplicate"
]
_SUM_COLUMNS = ["claim_count", "imputed", *_COUNT_FEATURES, *MEAN_FEATURES]
_SUM_COLUMNS += [f"{name}_known" for name in MEAN_FEATURES]

# A tally's ``kind`` is its index in this tuple. ``one_offs`` counts a provider's claims whose
# signature is unique across all claims.
_DELTA_COLUMNS = (*DEGREE_FEATURES, "one_offs")
_SIGNATURE_KIND = _DELTA_COLUMNS.index("one_offs")

# A 128-bit provider hash. Each signature tally stores the XOR of its claims' provider hashes.
# When one claim remains, the XOR identifies its provider without reading any other claims.
_PROVIDER_HASHES = {"owner": "xxhash64(provider)", "owner_low": "xxhash64(1, provider)"}

SUMS_SCHEMA = ", ".join(
    ["provider string, odd array<double>", *(f"{name} bigint" for name in _SUM_COLUMNS)]
)
TALLIES_SCHEMA = ", ".join(
    ["kind int, provider string, item string"]
    + [f"{name} bigint, {name}_before bigint" for name in ("claims", *_PROVIDER_HASHES)]
)


def _select_with_provider_hash(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        *columns,
        *(f"{hash_sql} AS {name}" for name, hash_sql in _PROVIDER_HASHES.items()),
    )


def compute_signed_sums(inputs: DataFrame) -> DataFrame:
    """Aggregate signed ``build_feature_inputs`` rows into provider deltas in ``SUMS_SCHEMA``.

    Amounts are summed in cents. Very large or fractional-cent amounts are stored unchanged in
    ``odd``, which is part of the grouping key. ``imputed`` counts the claims whose deductible is
    imputed with the mode.
    """

    def to_cents(name: str) -> str:
        is_representable = f"abs({name}) < 1e7 AND rint(100 * {name}) / 100 = {name}"
        return f"if({is_representable}, try_cast(rint(100 * {name}) AS bigint), NULL)"

    raw_amounts = [
        f"if({to_cents(name)} IS NULL, {name}, NULL) AS odd_{name}" for name in _AMOUNTS
    ]
    raw_cols = ", ".join(f"odd_{name}" for name in _AMOUNTS)
    terms = {name: name for name in _SUM_COLUMNS} | {
        name: to_cents(name) for name in _AMOUNTS
    }
    terms |= {f"{name}_known": f"int({name} IS NOT NULL)" for name in MEAN_FEATURES}
    terms |= {
        "claim_count": "1",
        "imputed": f"int(inpatient = 1 AND {DEDUCTIBLE} IS NULL)",
    }
    return (
        inputs.selectExpr("*", *raw_amounts)
        .groupBy(
            "provider",
            F.expr(f"if(coalesce({raw_cols}) IS NULL, NULL, array({raw_cols})) odd"),
        )
        .agg(
            *(
                F.expr(f"sum(bigint(sign) * {term}) AS {name}")
                for name, term in terms.items()
            )
        )
    )


def explode_tally_keys(claims: DataFrame) -> DataFrame:
    """Explode each signed claim into three tally keys: patient, physician and ``signature``."""
    keys = "0, provider, beneid, 1, provider, attendingphysician, 2, NULL, signature"
    exploded = _select_with_provider_hash(
        claims, f"stack(3, {keys}) AS (kind, linked, item)", "bigint(sign) AS claims"
    )
    return exploded.withColumnRenamed("linked", "provider")


def compute_tally_changes(inputs: DataFrame, prior_changes: DataFrame) -> DataFrame:
    """Compute each tally's delta from signed inputs, alongside the total of its ``prior_changes``."""
    value_cols = ["claims", *_PROVIDER_HASHES]
    new_changes = explode_tally_keys(inputs).selectExpr(
        *TALLY_KEY, *value_cols, "true AS is_new"
    )
    all_changes = new_changes.union(
        prior_changes.selectExpr(*TALLY_KEY, *value_cols, "false")
    )

    def build_agg_sql(name: str, condition: str) -> str:
        if name == "claims":
            return f"sum(if({condition}, claims, 0))"
        return f"bit_xor(if({condition} AND kind = {_SIGNATURE_KIND}, {name}, 0))"

    return (
        all_changes.groupBy(*TALLY_KEY)
        .agg(
            *(
                F.expr(f"{build_agg_sql(name, 'is_new')} AS {name}")
                for name in value_cols
            ),
            *(
                F.expr(f"{build_agg_sql(name, 'NOT is_new')} AS {name}_before")
                for name in value_cols
            ),
        )
        .filter(" OR ".join(f"{name} != 0" for name in value_cols))
    )


def compute_count_deltas(tallies: DataFrame) -> DataFrame:
    """Derive each ``owner``'s connection and ``one_offs`` deltas from ``compute_tally_changes``."""

    def build_owner_sql(is_after: bool) -> str:
        """Build SQL for the provider hash of a link, or of a signature's only claim."""
        xor_hashes = (
            f"{name}_before ^ {name if is_after else 0}" for name in _PROVIDER_HASHES
        )
        hash_pairs = zip(xor_hashes, _PROVIDER_HASHES.values())
        return ", ".join(
            f"if(kind = {_SIGNATURE_KIND}, {xor_hash}, {link_hash})"
            for xor_hash, link_hash in hash_pairs
        )

    def build_count_condition(claim_count: str) -> str:
        return f"if(kind = {_SIGNATURE_KIND}, {claim_count} = 1, {claim_count} > 0)"

    before = f"{build_owner_sql(False)}, -int({build_count_condition('claims_before')})"
    after = f"{build_owner_sql(True)}, int({build_count_condition('claims_before + claims')})"
    deltas = tallies.selectExpr(
        "kind", f"stack(2, {before}, {after}) AS (owner, owner_low, credit)"
    )
    return deltas.filter("credit != 0").selectExpr(
        *_PROVIDER_HASHES,
        *(
            f"if(kind = {kind}, credit, 0) AS {name}"
            for kind, name in enumerate(_DELTA_COLUMNS)
        ),
    )


def _mean(name: str, deductible_mode: float | None) -> Column:
    total, count = F.col(name), F.col(f"{name}_known")
    if name in _AMOUNTS:
        total = total / 100 + F.col(f"odd_{name}")
    if name == DEDUCTIBLE and deductible_mode is not None:
        total = total + F.col("imputed") * deductible_mode
        count = count + F.col("imputed")
    return F.try_divide(total, count)


def build_incremental_features(
    sums: DataFrame,
    current_features: DataFrame,
    count_deltas: DataFrame,
    deductible_mode: float | None,
) -> DataFrame:
    """Build updated provider features from ``sums``, ``current_features`` and new ``count_deltas``.

    ``sums`` must contain all rows for the providers being updated. ``deductible_mode`` is the most
    frequent deductible. A provider with no remaining claims has ``claim_count`` 0.
    """
    raw_amounts = sums.filter("odd IS NOT NULL").groupBy("provider", "odd")
    raw_amounts = raw_amounts.agg(F.sum("claim_count").alias("claims"))
    dfs = [
        _select_with_provider_hash(sums, "provider", *_SUM_COLUMNS),
        _select_with_provider_hash(
            raw_amounts,
            *(f"claims * odd[{i}] AS odd_{name}" for i, name in enumerate(_AMOUNTS)),
        ),
        _select_with_provider_hash(
            current_features, *DEGREE_FEATURES, "claim_count - duplicate AS one_offs"
        ),
        # Pre-aggregate while rows are narrow: there are several per claim, and the union is sorted.
        count_deltas.groupBy(*_PROVIDER_HASHES).agg(
            *(F.sum(name).alias(name) for name in _DELTA_COLUMNS)
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    measure_cols = (
        name for name in combined.columns if name not in ("provider", *_PROVIDER_HASHES)
    )
    totals = combined.groupBy(*_PROVIDER_HASHES).agg(
        F.max("provider").alias("provider"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_cols),
    )
    derived = {name: _mean(name, deductible_mode) for name in MEAN_FEATURES}
    derived["duplicate"] = F.expr("claim_count - one_offs")
    return totals.withColumns(derived).select("provider", *FEATURES)
