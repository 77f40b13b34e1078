"""Incrementally update stored claims and provider features from the claim feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.concurrency import run_concurrently
from claimrisk.dataset import Dataset
from claimrisk.errors import InputError
from claimrisk.functions.slots import code_signature
from claimrisk.operators import tallies
from claimrisk.operators.features import build_feature_inputs
from claimrisk.operators.feed import (
    VERSION_COLUMNS,
    compute_claim_deltas,
    parse_feed_claims,
    get_latest_versions,
)
from claimrisk.operators.joins import (
    BROADCAST_BYTES,
    hashes_fit_broadcast,
    filter_by_key_hash,
)
from claimrisk.schema import CLAIM_KEY, DEDUCTIBLE, INPATIENT_SCHEMA
from claimrisk.session import small_tasks
from claimrisk.sources.sinks import resolve_output_folder
from claimrisk.sources.versioned import AppendOnlyTable, KeyedTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import FEATURES, MEAN_FEATURES

# A message yields up to two claim deltas, each with one sums row and three tallies of two count
# deltas each: 2 * (1 + 3 * 2).
_KEYS_PER_MESSAGE = 14

_FEATURES_SCHEMA = "provider string, " + ", ".join(
    f"{name} {'double' if name in MEAN_FEATURES else 'bigint'}" for name in FEATURES
)
_DEDUCTIBLES_SCHEMA = "amount double, claims bigint"


class ClaimStore:
    """The target claim table for feed merges, with a log of received messages.

    Feeds may overlap, repeat or arrive out of order, and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            f"inpatient int, {INPATIENT_SCHEMA.toDDL()}, outcome string, versions bigint,"
            " received_at timestamp, feed_id bigint"
        )
        self._claims = KeyedTable(spark, f"{folder}/claims", schema, CLAIM_KEY)
        self._messages = KeyedTable(
            spark,
            f"{folder}/messages",
            "inpatient int, claimid string, feed_id bigint",
            [*CLAIM_KEY, "feed_id"],
            spread_by=CLAIM_KEY,
        )

    def initialize(self, claims: DataFrame) -> None:
        """Write ``claims`` as the initial version. No-op if already initialized."""
        if self._claims.next_version() == 0:
            self._claims.commit(
                0, claims.selectExpr("*", "'kept' AS outcome", "0 AS versions")
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest version of each claim in the feed; only those claims are written."""
        feed_claims = parse_feed_claims(feed)
        messages = feed_claims.select(*self._messages.key).distinct()
        self._messages.commit(self._messages.next_version(), messages)
        # Aggregate before the join to avoid skew: one claim may have a large share of all messages.
        history = self._messages.read(keys=feed_claims.select(*CLAIM_KEY))
        version_counts = history.groupBy(*CLAIM_KEY).agg(F.count("*").alias("versions"))

        # Rows from the initial load have null version columns, so any message supersedes them.
        existing_claims = self._claims.read(keys=feed_claims).drop("versions")
        outcome = F.expr(
            "if(bool_or(outcome IN ('kept', 'updated')), 'updated', 'inserted')"
        )
        merged = get_latest_versions(
            existing_claims.unionByName(feed_claims, allowMissingColumns=True),
            outcome=outcome,
        )
        self._claims.commit(
            self._claims.next_version(), merged.join(version_counts, list(CLAIM_KEY))
        )

    def read(self) -> DataFrame:
        """Return all claims with ``outcome`` (kept, updated or inserted) and feed version count."""
        return self._claims.read().drop(*VERSION_COLUMNS)


def _prefilter_by_keys(
    df: DataFrame, key_columns: Sequence[str], keys_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``. Hash collisions may cause false positives."""
    return filter_by_key_hash(
        df, key_columns, keys_df.select(F.xxhash64(*key_columns)), can_broadcast
    )


def _get_deductible_deltas(claim_deltas: DataFrame) -> DataFrame:
    with_deductible = claim_deltas.filter(f"inpatient = 1 AND {DEDUCTIBLE} IS NOT NULL")
    return with_deductible.selectExpr(f"{DEDUCTIBLE} AS amount", "sign AS claims")


class FeatureStore:
    """A provider feature table that is refreshed incrementally from changed claims only.

    Each version's signed deltas (see ``operators.tallies``) are stored alongside it in ``moves``
    (claim deltas), ``sums`` and ``tallies``. They take effect only once that table version is
    committed, so an interrupted refresh is safe to retry. If a feed's keys fit within
    ``broadcast_bytes``, only the affected rows are shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, broadcast_bytes: int = BROADCAST_BYTES
    ) -> None:
        claim_schema = f"inpatient int, {INPATIENT_SCHEMA.toDDL()}, received_at timestamp, feed_id bigint"
        self._spark = spark
        self._broadcast_bytes = broadcast_bytes
        self._table = KeyedTable(spark, folder, _FEATURES_SCHEMA, ["provider"])
        self._moves = AppendOnlyTable(
            spark, f"{folder}/moves", f"{claim_schema}, sign int"
        )
        self._sums = AppendOnlyTable(spark, f"{folder}/sums", tallies.SUMS_SCHEMA)
        self._tallies = AppendOnlyTable(
            spark, f"{folder}/tallies", tallies.TALLIES_SCHEMA
        )
        self._amounts = AppendOnlyTable(
            spark, f"{folder}/deductibles", _DEDUCTIBLES_SCHEMA
        )

    def initialize(self, dataset: Dataset) -> None:
        """Write the initial features from ``dataset``. No-op if already initialized."""
        if not self._table.next_version():
            with small_tasks(self._spark):
                self._tally_stored(dataset)

    def _tally_stored(self, dataset: Dataset) -> None:
        claims = dataset.claims.withColumn("sign", F.lit(1))
        listed_claims = dataset.of_listed_providers(claims)
        # A shuffle hash join holds each task's patients in memory and avoids sorting the claims.
        inputs = build_feature_inputs(
            listed_claims, dataset.beneficiaries.hint("shuffle_hash"), keep=["sign"]
        )

        def initialize_deductibles() -> tuple[float | None, ...]:
            counts = (
                _get_deductible_deltas(claims)
                .groupBy("amount")
                .agg(F.sum("claims").alias("claims"))
            )
            self._amounts.append(0, counts)
            return self._usual_deductibles(self._moves.read(0), self._moves.read(0))

        sums, tally_changes, (deductible_mode, _) = run_concurrently(
            self._spark,
            lambda: self._sums.append(0, tallies.compute_signed_sums(inputs)),
            lambda: self._tallies.append(
                0, tallies.compute_tally_changes(inputs, self._tallies.read(0))
            ),
            initialize_deductibles,
        )
        count_deltas = tallies.compute_count_deltas(tally_changes)
        self._table.commit(
            0,
            tallies.build_incremental_features(
                sums, self.read(), count_deltas, deductible_mode
            ),
        )

    def _usual_deductibles(
        self, applied_deltas: DataFrame, new_deltas: DataFrame
    ) -> tuple[float | None, ...]:
        """Return the mode of the inpatient deductible before and after applying ``new_deltas``."""
        previous_counts = self._amounts.read().union(
            _get_deductible_deltas(applied_deltas)
        )
        previous_counts = previous_counts.selectExpr("*", "claims AS earlier")
        counts = previous_counts.union(
            _get_deductible_deltas(new_deltas).selectExpr("*", "0")
        ).groupBy("amount")
        counts = counts.agg(
            *(F.sum(name).alias(name) for name in ("earlier", "claims"))
        )
        mode_expr = "max_by(amount, if({0} > 0, struct({0}, -amount), NULL))".format
        return tuple(
            counts.selectExpr(mode_expr("earlier"), mode_expr("claims")).first()
        )

    def refresh(self, dataset: Dataset, feed: DataFrame) -> None:
        """Apply a feed to the features of ``dataset``. Feeds may overlap or arrive out of order."""
        if not (version := self._table.next_version()):
            raise InputError(
                "the feature table must be initialized before it is refreshed"
            )
        with small_tasks(self._spark):
            self._apply(dataset, feed, version)

    def _apply(self, dataset: Dataset, feed: DataFrame, version: int) -> None:
        can_broadcast = hashes_fit_broadcast(
            _KEYS_PER_MESSAGE * feed.count(), self._broadcast_bytes
        )
        feed_claims = parse_feed_claims(feed)
        applied_deltas = self._moves.read(version)
        existing_claims = dataset.claims.unionByName(
            applied_deltas.filter("sign = 1"), allowMissingColumns=True
        )
        existing_claims = _prefilter_by_keys(
            existing_claims, CLAIM_KEY, feed_claims, can_broadcast
        )
        new_deltas = self._moves.append(
            version, compute_claim_deltas(existing_claims, feed_claims)
        )

        listed_deltas = new_deltas
        if dataset.providers is not None:
            providers = _prefilter_by_keys(
                dataset.providers, ["provider"], new_deltas, can_broadcast
            )
            listed_deltas = new_deltas.join(providers, "provider", "left_semi")
        patients = _prefilter_by_keys(
            dataset.beneficiaries, ["beneid"], new_deltas, can_broadcast
        )
        inputs = build_feature_inputs(listed_deltas, patients, keep=["sign"])

        def append_tally_changes() -> DataFrame:
            tally_keys = tallies.explode_tally_keys(
                new_deltas.withColumn("signature", code_signature())
            )
            previous_tallies = _prefilter_by_keys(
                self._tallies.read(version),
                tallies.TALLY_KEY,
                tally_keys,
                can_broadcast,
            )
            return self._tallies.append(
                version, tallies.compute_tally_changes(inputs, previous_tallies)
            )

        sum_deltas, tally_changes, (previous_mode, deductible_mode) = run_concurrently(
            self._spark,
            lambda: self._sums.append(version, tallies.compute_signed_sums(inputs)),
            append_tally_changes,
            lambda: self._usual_deductibles(applied_deltas, new_deltas),
        )
        sums, count_deltas = self._sums.read(version + 1), tallies.compute_count_deltas(
            tally_changes
        )
        affected_hashes = count_deltas.select("owner").union(
            sum_deltas.select(F.xxhash64("provider"))
        )
        if deductible_mode != previous_mode:
            imputed_hashes = sums.filter("imputed > 0").select(F.xxhash64("provider"))
            affected_hashes, can_broadcast = (
                affected_hashes.union(imputed_hashes),
                False,
            )
        sums, current_features = (
            filter_by_key_hash(df, ["provider"], affected_hashes, can_broadcast)
            for df in (sums, self.read())
        )
        updated_features = tallies.build_incremental_features(
            sums, current_features, count_deltas, deductible_mode
        )
        self._table.commit_marked(
            version, updated_features, is_removed=F.col("claim_count") == 0
        )

    def read(self) -> DataFrame:
        return self._table.read()


def claims_feed_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's new and corrected claims into a table of the stored claims."""
    warehouse = Warehouse(spark, tables)
    store = ClaimStore(spark, resolve_output_folder(spark, output, "claim-store"))
    store.initialize(warehouse.claims)
    store.merge(warehouse.read("claim_feed"))
    return store.read()


def provider_features_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write provider features from the stored claims, then refresh them with the feed."""
    warehouse = Warehouse(spark, tables)
    store = FeatureStore(spark, resolve_output_folder(spark, output, "feature-store"))
    store.initialize(warehouse.dataset)
    store.refresh(warehouse.dataset, warehouse.read("claim_feed"))
    return store.read()
