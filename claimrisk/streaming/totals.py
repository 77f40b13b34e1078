"""Running provider totals with retractions for corrected claims.

Streaming aggregates do not support retractions, so Spark's state store tracks the current version
of each claim and emits it as a retraction when a newer one arrives. This signed changelog is
applied to two tables: claim counts per provider-patient or provider-physician edge, and provider
totals. Updates are incremental: a batch never reads a claims table or recomputes a provider.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimrisk.concurrency import run_concurrently
from claimrisk.operators.feed import parse_feed_claims
from claimrisk.schema import CLAIM_KEY, REIMBURSED
from claimrisk.sources.scratch import short_lived_tables
from claimrisk.sources.sinks import resolve_output_folder
from claimrisk.sources.versioned import KeyedTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.streaming.runner import StreamJob, read_table_stream

# Decimal sums allow retractions without rounding errors that depend on batch boundaries.
# No decimal type covers the double range, so keep one sum per magnitude, in 65536**magnitude units.
_SCALED_AMOUNT_TYPE = "decimal(38, 20)"
_MAGNITUDE = f"int(least(greatest(floor(log2(abs({REIMBURSED})) / 16), -63), 63))"
_AGGREGATION_COLUMNS = (
    "inpatient",
    "beneid",
    "provider",
    "attendingphysician",
    REIMBURSED,
)
_VERSION_COLUMNS = ("received", "feed_id", "claim")
# Python call overhead far exceeds the cost per claim, so claims are hashed into shared state groups.
# A checkpoint can only be resumed with the group count it was written with.
_STATE_GROUPS = 2**15
_EDGE_KEY = ["provider", "network", "neighbour"]
_EDGES_SCHEMA = "provider string, network string, neighbour string, claims bigint"
_TOTALS_SCHEMA = (
    "provider string, claim_count bigint, inpatient_count bigint, patient_connections bigint,"
    f" attphys_connections bigint, paid_claims bigint, reimbursed map<int, {_SCALED_AMOUNT_TYPE}>"
)


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each claim's latest version per Arrow batch to reduce skew before the shuffle."""
    for batch in batches:
        sorted_versions = pa.table(batch).sort_by(
            [(name, "ascending") for name in _VERSION_COLUMNS]
        )
        claims = sorted_versions.group_by("key", use_threads=False)
        latest = claims.aggregate([(name, "last") for name in _VERSION_COLUMNS])
        yield from latest.rename_columns(batch.schema.names).to_batches()


def _update_version_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_versions = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    updates = {}
    for rows in arrivals:
        for key, *version in zip(
            *(rows[name].tolist() for name in ("key", *_VERSION_COLUMNS))
        ):
            if version > (updates.get(key) or stored_versions.get(key, [])):
                updates[key] = version
    if updates:
        state.update(
            (zlib.compress(json.dumps(stored_versions | updates).encode(), level=1),)
        )
        changes = [
            (latest[-1], stored_versions.get(key, [None])[-1])
            for key, latest in updates.items()
        ]
        yield pd.DataFrame(changes, columns=["added", "removed"])


def _build_claim_changelog(feed: DataFrame) -> DataFrame:
    """Emit each claim's latest version with ``sign`` 1 and the version it replaces with -1."""
    parsed_claims = parse_feed_claims(feed)
    versions = parsed_claims.selectExpr(
        f"to_json(struct({', '.join(CLAIM_KEY)})) AS key",
        *("unix_micros(received_at) AS received", "feed_id"),
        f"to_json(struct({', '.join(_AGGREGATION_COLUMNS)})) AS claim",
    )
    state_group = F.pmod(F.xxhash64("key"), F.lit(_STATE_GROUPS))
    claims = versions.mapInArrow(_keep_latest_per_batch, versions.schema).withColumn(
        "group", state_group
    )
    replacements = claims.groupBy("group").applyInPandasWithState(
        _update_version_state,
        outputStructType="added string, removed string",
        stateStructType="versions binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    changelog = replacements.selectExpr(
        "stack(2, added, 1, removed, -1) AS (claim, sign)"
    )
    claim = F.from_json(
        "claim", parsed_claims.select(*_AGGREGATION_COLUMNS).schema
    ).alias("claim")
    return (
        changelog.where("claim IS NOT NULL")
        .select(claim, "sign")
        .select("claim.*", "sign")
    )


def _sum_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    value_columns = (name for name in rows.columns if name not in key)
    return rows.groupBy(*key).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_columns)
    )


def _update_reimbursed_sums(
    previous_totals: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Add the signed amounts in ``changelog`` to each provider's previous sums per magnitude."""
    deltas = changelog.where(f"{REIMBURSED} IS NOT NULL").selectExpr(
        "provider",
        f"{_MAGNITUDE} AS magnitude",
        f"CAST(sign * {REIMBURSED} / pow(65536, {_MAGNITUDE}) AS {_SCALED_AMOUNT_TYPE}) AS units",
    )
    amounts = deltas.union(previous_totals.select("provider", F.explode("reimbursed")))
    entries = F.sort_array(F.collect_list(F.struct("magnitude", "units")))
    sums = _sum_by_key(amounts, ["provider", "magnitude"]).groupBy("provider")
    return sums.agg(F.map_from_entries(entries).alias("reimbursed"))


class _RunningTotals:
    """Maintains the edge and totals tables from each batch of ``_build_claim_changelog``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._links = KeyedTable(spark, f"{output}/links", _EDGES_SCHEMA, _EDGE_KEY)
        self._totals = KeyedTable(
            spark, f"{output}/providers", _TOTALS_SCHEMA, ["provider"]
        )

    def update(self, changelog: DataFrame, number: int) -> None:
        """Apply one batch. Reads use the pre-batch table versions, so replays are idempotent."""
        with short_lived_tables(self._spark) as materialize:
            changelog = materialize(changelog)
            edges = materialize(self._changed_links(changelog, number))
            totals = materialize(self._changed_totals(changelog, edges, number))
            run_concurrently(
                self._spark,
                lambda: self._links.commit_marked(number, edges, F.col("claims") == 0),
                lambda: self._totals.commit_marked(
                    number, totals, F.col("claim_count") == 0
                ),
            )

    def _changed_links(self, changelog: DataFrame, number: int) -> DataFrame:
        """Return affected edges with their new (``claims``) and previous (``earlier``) counts."""
        # A null physician is encoded as an empty string; the prefix avoids collisions with real IDs.
        deltas = changelog.selectExpr(
            "provider",
            "stack(2, 'patient', beneid, 'physician', coalesce('#' || attendingphysician, ''))"
            " AS (network, neighbour)",
            "sign AS claims",
            "0 AS earlier",
        )
        previous_edges = self._links.read(before=number, keys=deltas)
        return _sum_by_key(
            deltas.unionByName(previous_edges.selectExpr("*", "claims AS earlier")),
            _EDGE_KEY,
        )

    def _changed_totals(
        self, changelog: DataFrame, edges: DataFrame, number: int
    ) -> DataFrame:
        claim_deltas = changelog.selectExpr(
            "provider",
            "sign AS claim_count",
            "sign * inpatient AS inpatient_count",
            f"if({REIMBURSED} IS NULL, 0, sign) AS paid_claims",
        )
        degree_delta_sql = "int(claims > 0) - int(earlier > 0)"
        degree_deltas = edges.selectExpr(
            "provider",
            f"if(network = 'patient', {degree_delta_sql}, 0) AS patient_connections",
            f"if(network = 'physician', {degree_delta_sql}, 0) AS attphys_connections",
        )
        previous_totals = self._totals.read(before=number, keys=edges)
        rows = previous_totals.drop("reimbursed")
        for deltas in (claim_deltas, degree_deltas):
            rows = rows.unionByName(deltas, allowMissingColumns=True)
        return _sum_by_key(rows, ["provider"]).join(
            _update_reimbursed_sums(previous_totals, changelog), "provider", "left"
        )

    def read(self) -> DataFrame:
        mean_sql = (
            "aggregate(map_entries(reimbursed), 0D,"
            " (mean, part) -> mean + double(part.value) / paid_claims * pow(65536, part.key))"
        )
        return self._totals.read().selectExpr(
            "* EXCEPT (paid_claims, reimbursed)",
            f"if(paid_claims > 0, {mean_sql}, NULL) AS mean_reimbursed",
        )


def provider_totals_job(feed: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains provider totals over the latest claim versions in ``providers``."""
    totals = _RunningTotals(feed.sparkSession, output)
    return StreamJob(_build_claim_changelog(feed), totals.update, output, totals.read)


def stream_provider_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update provider features from the feed, keeping counts exact when claims are corrected."""
    feed = read_table_stream(Warehouse(spark, tables), "claim_feed")
    return provider_totals_job(
        feed, resolve_output_folder(spark, output, "provider-totals")
    ).catch_up()
