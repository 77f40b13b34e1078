"""Jobs that build clean claims and provider features from raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.dataset import Dataset
from claimrisk.errors import InputError
from claimrisk.operators import cleaning, features
from claimrisk.operators.ingest import BUNDLE_FOLDERS, ESSENTIAL_FOLDERS
from claimrisk.plans.ingest import (
    load_bundle,
    load_dataset,
    load_tables,
    require_inputs,
    require_rows,
    unpack_delivery,
)
from claimrisk.schema import CLAIM_KEY
from claimrisk.session import configure
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import (
    csv_stage,
    resolve_output_folder,
    read_csv,
    require_disjoint_paths,
    write_csv,
    write_table,
)
from claimrisk.sources.warehouse import RAW_TABLES, Warehouse
from claimrisk.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MODES = ("clean", "features", "both")

# Gzip CSV output above this input size: enriched claims as text are about 10x their Parquet size.
_PLAIN_CSV_CLAIM_BYTES = 32 * 2**20


def _should_compress(warehouse: Warehouse, compress: bool | None) -> bool:
    return (
        warehouse.claim_bytes > _PLAIN_CSV_CLAIM_BYTES if compress is None else compress
    )


def prepare(
    spark: SparkSession,
    mode: str,
    inputs: Sequence[str],
    output: str,
    feature_set: str = "full",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    allow_empty: bool = False,
    with_providers: bool = True,
) -> DataFrame:
    """Clean claims, build provider features, or both, and write the result to ``output`` as CSV.

    ``clean`` and ``both`` take the raw inputs of ``load_dataset``; for CSV inputs, reports and
    quarantined lines go to ``<output>_ingest``. ``features`` takes the output folder of ``clean``.
    """
    if mode not in MODES:
        raise InputError(f"unknown mode {mode!r}; choose from {MODES}")
    output = output.rstrip("/")
    require_disjoint_paths(configure(spark), output, inputs)
    if mode == "features":
        require_inputs(spark, inputs, ["clean claims"])
        claims = read_csv(spark, inputs[0])
        if not allow_empty:
            require_rows(claims, "clean claims")
        return write_csv(
            features.features_from_clean(claims, feature_set, vocabulary), output
        )
    dataset = load_dataset(
        spark, inputs, f"{output}_ingest", allow_empty, with_providers
    )
    if mode == "clean":
        return write_csv(cleaning.clean_claims(dataset, vocabulary), output)
    features_df = features.features_from_raw(dataset, feature_set, vocabulary)
    return write_csv(features_df, output)


def claims_preprocess(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and enrich the claims that have a known patient and a listed provider."""
    return cleaning.clean_claims(Warehouse(spark, tables).spread_dataset)


def provider_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    feature_set: str = "full",
) -> DataFrame:
    """Build one row of billing, patient and network features per listed provider."""
    inputs = Warehouse(spark, tables).raw_paths
    output = resolve_output_folder(spark, output, "features")
    return prepare(spark, "both", inputs, output, feature_set, allow_empty=True)


def physician_feature_set(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the 44-feature set that replaces procedure and state features with physician ones."""
    return provider_features(spark, tables, output, feature_set="physicians")


def provider_features_staged(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    compress: bool | None = None,
) -> DataFrame:
    """Stage clean claims as CSV, then build features from them for all billing providers.

    A rerun skips the first stage if it already completed with the same inputs. The staged CSV is
    gzipped for large inputs; set ``compress`` to override.
    """
    warehouse = Warehouse(spark, tables)
    output = resolve_output_folder(spark, output, "staged-features")
    inputs = warehouse.raw_paths[:3]
    require_inputs(spark, inputs, RAW_TABLES[:3])
    staging_path = f"{output}/clean_claims"
    dataset = Dataset(warehouse.claims, warehouse.beneficiaries)
    compress = _should_compress(warehouse, compress)
    csv_stage(
        spark, staging_path, inputs, lambda: cleaning.clean_claims(dataset), compress
    )
    return prepare(
        spark, "features", [staging_path], f"{output}/features", allow_empty=True
    )


def bundle_features(
    spark: SparkSession, folders: Mapping[str, str], output: str
) -> DataFrame:
    """Load a bundle's four CSV folders and write features for scoring to ``<output>/features``.

    The validation report, typed tables and quarantined lines are also written under ``output``.
    """
    require_disjoint_paths(configure(spark), output, list(folders.values()))
    dataset = load_bundle(spark, folders, output)
    return write_csv(features.features_from_raw(dataset), f"{output}/features")


def csv_bundle_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate and load the delivered CSV bundle, and build features for model scoring."""
    folders = unpack_delivery(spark, tables, *BUNDLE_FOLDERS)
    return bundle_features(
        spark, folders, resolve_output_folder(spark, output, "bundle-features")
    )


def bundle_clean_claims(
    spark: SparkSession, folders: Mapping[str, str], output: str
) -> DataFrame:
    """Build ``<output>/clean_claims`` from the inpatient, outpatient and beneficiary CSV folders.

    No provider list is needed, and ``prepare`` can build features from the result alone. The typed
    tables and quarantined lines are also written under ``output``.
    """
    require_disjoint_paths(configure(spark), output, list(folders.values()))
    dataset = load_tables(spark, folders, output, with_providers=False)
    return write_csv(cleaning.clean_claims(dataset), f"{output}/clean_claims")


def csv_bundle_clean_claims(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build clean claims from the delivered claim and patient files, without a provider list."""
    folders = unpack_delivery(spark, tables, *ESSENTIAL_FOLDERS)
    claims = bundle_clean_claims(
        spark, folders, resolve_output_folder(spark, output, "bundle-claims")
    )
    return claims.select(*cleaning.CORE_COLUMNS)


def _learn_physicians(claims: DataFrame, output: str | None) -> list[str]:
    path = (
        f"{resolve_output_folder(claims.sparkSession, output, 'physicians')}/physicians"
    )
    return features.collect_physician_ids(
        write_table(features.get_top_physicians(claims), path)
    )


def claim_indicators(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    physicians: Sequence[str] = (),
) -> DataFrame:
    """Build top-physician, no-physician and unusual-diagnosis indicators for each valid claim.

    If ``physicians`` is empty, the top ten by claim count are used and written to
    ``<output>/physicians``.
    """
    dataset = Warehouse(spark, tables).dataset
    claims = dataset.usable(dataset.claims)
    indicators = features.indicator_columns(
        physicians or _learn_physicians(claims, output)
    )
    return claims.withColumns(indicators).select(*CLAIM_KEY, "provider", *indicators)


def provider_physician_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    physicians: Sequence[str] = (),
) -> DataFrame:
    """Count claims per provider with each top physician, no physician or unusual diagnoses.

    If ``physicians`` is empty, the top ten by claim count are used and written to
    ``<output>/physicians``.
    """
    dataset = Warehouse(spark, tables).dataset
    claims = dataset.usable(dataset.claims)
    return features.build_physician_features(
        claims, physicians or _learn_physicians(claims, output)
    )


def exploration_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spell_out_missing: bool = False,
    compress: bool | None = None,
) -> DataFrame:
    """Full outer join claims, patients and providers, and export the result as CSV.

    ``spell_out_missing`` fills missing codes with the string ``"None"`` in the export, but not in
    the returned DataFrame. The export is gzipped for large inputs; set ``compress`` to override.
    """
    warehouse = Warehouse(spark, tables)
    joined_df = cleaning.lossless_table(warehouse.dataset)
    compress = _should_compress(warehouse, compress)
    output = resolve_output_folder(spark, output, "exploration")
    if not spell_out_missing:
        return write_csv(joined_df, output, compress=compress)
    joined_df = materialize(joined_df, "exploration")
    write_csv(cleaning.fill_missing_codes(joined_df), output, compress=compress)
    return joined_df
