"""Jobs that validate and load delivered CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.concurrency import map_concurrently, run_concurrently
from claimrisk.dataset import Dataset, union_claims
from claimrisk.errors import InputError
from claimrisk.operators import ingest
from claimrisk.schema import (
    BENEFICIARIES_SCHEMA,
    CLAIM_COLUMNS,
    CLAIM_KEY,
    PROVIDERS_SCHEMA,
    TABLE_SCHEMAS,
)
from claimrisk.sources.delivery import Delivery, unpack
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.scratch import materialize, new_scratch_path
from claimrisk.sources.sinks import (
    MANIFEST,
    resolve_output_folder,
    read_csv,
    write_table,
)
from claimrisk.sources.warehouse import RAW_TABLES, Warehouse


def _load_table(
    records: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
    output: str,
    table: str,
) -> DataFrame:
    """Deduplicate records by key, write them to ``<output>/<table>`` and quarantine rejects."""
    validated_df = ingest.reject_duplicates(
        materialize(records, "parsed-lines"), key_columns
    )
    accepted_df, _ = run_concurrently(
        records.sparkSession,
        lambda: write_table(
            ingest.get_accepted_records(validated_df, columns), f"{output}/{table}"
        ),
        lambda: write_table(
            ingest.get_rejected_records(validated_df), f"{output}/quarantine/{table}"
        ),
    )
    return accepted_df


def _open_delivery(
    spark: SparkSession, paths: Mapping[str, str], *folders: str
) -> Delivery:
    return Delivery.from_paths(
        spark, {name: paths[name] for name in folders if name in paths}
    )


def load_claims(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Load the CSV files at ``paths["inpatient"]`` and ``paths["outpatient"]`` into one table."""
    records = ingest.parse_claims(_open_delivery(spark, paths, *ingest.CLAIM_FOLDERS))
    return _load_table(
        records, CLAIM_KEY, ["inpatient", *CLAIM_COLUMNS], output, "claims"
    )


def load_beneficiaries(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Load the CSV files at ``paths["beneficiaries"]``."""
    delivery = _open_delivery(spark, paths, "beneficiaries")
    records = ingest.parse_records(delivery, BENEFICIARIES_SCHEMA, ["beneid"])
    return _load_table(
        records, ["beneid"], BENEFICIARIES_SCHEMA.names, output, "beneficiaries"
    )


def load_providers(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Load the CSV files at ``paths["providers"]``; labels are optional."""
    records = ingest.parse_records(
        _open_delivery(spark, paths, "providers"), PROVIDERS_SCHEMA, ["provider"]
    )
    return _load_table(
        records, ["provider"], PROVIDERS_SCHEMA.names, output, "providers"
    )


def validate_bundle(delivery: Delivery, output: str) -> tuple[DataFrame, list[str]]:
    """Write the per-file ``validation`` report and the bundle-level ``verdict`` table.

    Returns the report and any required folders without data, which make the bundle unusable.
    """
    report = write_table(ingest.build_file_report(delivery), f"{output}/validation")
    empty_folders = ingest.folders_without_data(report)
    verdict = {
        "usable": not empty_folders,
        "folders_without_data": ",".join(empty_folders),
    }
    write_table(create_literal_df(report.sparkSession, [verdict]), f"{output}/verdict")
    return report, empty_folders


def load_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    with_providers: bool = True,
) -> Dataset:
    """Load claims, beneficiaries and, if ``with_providers`` is true, the provider list."""
    loaders = [
        load_claims,
        load_beneficiaries,
        *([load_providers] if with_providers else []),
    ]
    return Dataset(
        *map_concurrently(spark, lambda loader: loader(spark, paths, output), loaders)
    )


def load_bundle(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    with_providers: bool = True,
) -> Dataset:
    """Validate a bundle and load it into ``output``, raising ``InputError`` if it is unusable."""
    _, empty_folders = validate_bundle(Delivery.from_paths(spark, paths), output)
    if empty_folders:
        raise InputError(
            f"the bundle is unusable: there is no data for {', '.join(empty_folders)}"
        )
    return load_tables(spark, paths, output, with_providers)


def require_inputs(
    spark: SparkSession, paths: Sequence[str], names: Sequence[str]
) -> None:
    """Raise ``InputError`` unless each named input has exactly one existing path."""
    if len(paths) != len(names):
        raise InputError(
            f"expected {len(names)} inputs ({', '.join(names)}), got {len(paths)}"
        )
    for name, path in zip(names, paths):
        if not HadoopPath(spark, path).exists():
            raise InputError(f"the input {name} is missing: {path}")


def require_rows(df: DataFrame, name: str) -> None:
    if df.isEmpty():
        raise InputError(f"the input {name} is empty")


def _is_parquet(spark: SparkSession, path: str) -> bool:
    has_parquet_suffix = path.rstrip("/").endswith(".parquet")
    return has_parquet_suffix or bool(HadoopPath(spark, path).matching("*.parquet"))


def load_dataset(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    allow_empty: bool = False,
    with_providers: bool = True,
) -> Dataset:
    """Load inpatient claims, outpatient claims, beneficiaries and providers, given in that order.

    Inputs must be all Parquet or all CSV; CSV is validated and loaded into ``output``. If
    ``with_providers`` is false, pass only the first three paths; all billing providers are included.
    """
    require_inputs(spark, paths, RAW_TABLES if with_providers else RAW_TABLES[:3])
    parquet_flags = {_is_parquet(spark, path) for path in paths}
    if len(parquet_flags) > 1:
        raise InputError("the inputs must be all Parquet or all CSV")
    if parquet_flags == {False}:
        folders = dict(zip(ingest.BUNDLE_FOLDERS, paths))
        dataset = load_bundle(spark, folders, output, with_providers)
        if with_providers and not allow_empty:
            require_rows(dataset.providers, "providers")
        return dataset

    def read_parquet_table(
        name: str, path: str, required_columns: Sequence[str]
    ) -> DataFrame:
        actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
        missing_columns = [
            column for column in required_columns if column not in actual_columns
        ]
        if missing_columns:
            raise InputError(f"the input {name} lacks {', '.join(missing_columns)}")
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        if not allow_empty:
            require_rows(df, name)
        return df

    table_specs = zip(RAW_TABLES, paths, ingest.REQUIRED_COLUMNS.values())
    inpatient, outpatient, *other_dfs = map_concurrently(
        spark, lambda spec: read_parquet_table(*spec), table_specs
    )
    return Dataset(union_claims(inpatient, outpatient), *other_dfs)


def read_table_auto(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, a CSV folder written by this library, or other CSV with an inferred schema."""
    require_inputs(spark, [path], ["table"])
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    if HadoopPath(spark, path).holds(MANIFEST):
        return read_csv(spark, path)
    return ingest.read_inferred(Delivery.from_paths(spark, {"table": path}), "table")


def unpack_delivery(spark: SparkSession, tables: str, *folders: str) -> dict[str, str]:
    """Extract folders from the ``delivery_lines`` archive table to CSV files in scratch space."""
    lines = Warehouse(spark, tables).read("delivery_lines")
    return unpack(lines, new_scratch_path(spark, "delivery"), folders)


def csv_bundle_validation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check every delivered file for missing columns, missing data and field count mismatches."""
    delivery = Delivery.from_table(Warehouse(spark, tables).read("delivery_lines"))
    report, _ = validate_bundle(
        delivery, resolve_output_folder(spark, output, "validation")
    )
    return report


def csv_claims_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the delivered claim files into one typed table and quarantine rejected lines."""
    paths = unpack_delivery(spark, tables, *ingest.CLAIM_FOLDERS)
    return load_claims(spark, paths, resolve_output_folder(spark, output, "ingest"))


def csv_beneficiaries_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the delivered beneficiary files into one typed table and quarantine rejected lines."""
    paths = unpack_delivery(spark, tables, "beneficiaries")
    return load_beneficiaries(
        spark, paths, resolve_output_folder(spark, output, "ingest")
    )


def csv_inferred_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each delivered column's type, as used by ``read_inferred`` to read a folder."""
    return ingest.infer_types(
        Delivery.from_table(Warehouse(spark, tables).read("delivery_lines"))
    )
