"""Validate, parse and deduplicate the records of a CSV delivery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from claimrisk.functions.csv_text import (
    VALUE_KINDS,
    parse_as,
    unquote,
    infer_value_kind,
)
from claimrisk.operators.joins import broadcast_if_small
from claimrisk.schema import BENEFICIARIES_SCHEMA, INPATIENT_SCHEMA, OUTPATIENT_SCHEMA
from claimrisk.sources.delivery import Delivery
from claimrisk.sources.scratch import materialize

REQUIRED_COLUMNS = {
    "inpatient": INPATIENT_SCHEMA.names,
    "outpatient": OUTPATIENT_SCHEMA.names,
    "beneficiaries": BENEFICIARIES_SCHEMA.names,
    "providers": ["provider"],
}
BUNDLE_FOLDERS = tuple(REQUIRED_COLUMNS)
CLAIM_FOLDERS = ("inpatient", "outpatient")
ESSENTIAL_FOLDERS = (*CLAIM_FOLDERS, "beneficiaries")

LINEAGE_COLUMNS = ("folder", "file_name", "line_no", "line_text")

_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
}


def build_file_report(
    delivery: Delivery, required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report each file's missing and extra columns, data and ragged line counts, and ``status``."""
    expected_columns = F.coalesce(
        *(
            F.when(F.col("folder") == folder, F.lit(sorted(columns)))
            for folder, columns in required_columns.items()
        )
    )
    line_counts = (
        delivery.records()
        .groupBy("folder", "file_name")
        .agg(
            F.count("*").alias("data_lines"), F.count_if("ragged").alias("ragged_lines")
        )
    )
    files = delivery.files().withColumn("wanted", expected_columns)
    return files.join(line_counts, ["folder", "file_name"], "left").selectExpr(
        "folder",
        "file_name",
        "concat_ws(',', array_except(wanted, header)) AS missing_columns",
        "size(filter(header, name -> array_contains(wanted, name) IS NOT TRUE)) AS extra_columns",
        "coalesce(data_lines, 0) AS data_lines",
        "coalesce(ragged_lines, 0) AS ragged_lines",
        """CASE WHEN wanted IS NULL THEN 'unknown_folder'
                WHEN size(array_except(wanted, header)) > 0 THEN 'missing_columns'
                WHEN data_lines IS NULL THEN 'empty'
                ELSE 'ok' END AS status""",
    )


def folders_without_data(
    report: DataFrame, folders: Sequence[str] = ESSENTIAL_FOLDERS
) -> list[str]:
    """Return the folders that are missing or have no data in a ``build_file_report`` result."""
    non_empty_files = report.filter(
        F.col("folder").isin(*folders) & (F.col("data_lines") > 0)
    )
    non_empty_folders = non_empty_files.agg(F.collect_set("folder")).first()[0]
    return [folder for folder in folders if folder not in non_empty_folders]


def _parse_fields(
    delivery: Delivery, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Return ``ragged``, the passthrough columns and a parsed ``field_<n>`` per schema column."""
    field_columns = [f"field_{index}" for index in range(len(schema))]
    positions = F.transform(
        F.lit(schema.names), lambda name: F.array_position("header", name) - 1
    )
    raw_df = delivery.records(positions=positions.cast("array<int>")).selectExpr(
        "ragged",
        *passthrough_columns,
        *(
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(field_columns)
        ),
    )
    return raw_df.withColumns(
        {name: unquote(name) for name in field_columns}
    ).withColumns(
        {
            name: parse_as(name, field.dataType)
            for name, field in zip(field_columns, schema)
        }
    )


def parse_records(
    delivery: Delivery, schema: StructType, id_columns: Sequence[str]
) -> DataFrame:
    """Parse every data line into its lineage, the schema's columns and a rejection ``reason``.

    Columns are matched by header name. A line is rejected if it has the wrong number of fields or
    one of the ``id_columns`` is null. ``reason`` is null for valid records.
    """
    missing_id_clauses = " ".join(
        f"WHEN field_{schema.names.index(name)} IS NULL THEN 'missing_{name}'"
        for name in id_columns
    )
    return _parse_fields(delivery, schema, *LINEAGE_COLUMNS).selectExpr(
        *LINEAGE_COLUMNS,
        f"CASE WHEN ragged THEN 'field_count' {missing_id_clauses} END AS reason",
        *(f"field_{index} AS {name}" for index, name in enumerate(schema.names)),
    )


def parse_claims(delivery: Delivery) -> DataFrame:
    """Parse the claim folders with ``parse_records`` and derive ``inpatient`` from the folder."""
    records = parse_records(
        delivery, INPATIENT_SCHEMA, ["claimid", "beneid", "provider"]
    )
    return records.withColumn("inpatient", F.expr("int(folder = 'inpatient')"))


def reject_duplicates(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Reject all but the first valid record per key, ordered by file name and line number."""
    position = F.struct("file_name", "line_no")
    duplicate_keys = (
        records.filter("reason IS NULL")
        .groupBy(*key_columns)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    reason = F.coalesce(
        "reason", F.when(position > F.col("first_place"), "repeated_key")
    )
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "repeated-keys"))
    flagged_records = records.join(
        duplicate_keys, list(key_columns), "left"
    ).withColumn("reason", reason)
    return flagged_records.select(records.columns)


def get_accepted_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the valid records."""
    return records.filter("reason IS NULL").select(*columns)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the lineage columns and ``reason`` of the rejected records."""
    return records.filter("reason IS NOT NULL").select(*LINEAGE_COLUMNS, "reason")


def infer_types(delivery: Delivery) -> DataFrame:
    """Count the values of each kind per folder and column, and infer a type that fits them all."""
    count_columns = [f"{kind}_values" for kind in VALUE_KINDS]
    values = (
        delivery.records(names=F.col("header"))
        .selectExpr(
            "folder", "names", "posexplode(if(ragged, NULL, fields)) AS (index, field)"
        )
        .select(
            "folder",
            F.expr("names[index] AS column_name"),
            unquote("field").alias("text"),
        )
        .withColumn("kind", infer_value_kind("text"))
    )
    kind_counts = values.groupBy("folder", "column_name").agg(
        *(
            F.expr(f"count_if(kind = '{kind}') AS {name}")
            for kind, name in zip(VALUE_KINDS, count_columns)
        )
    )
    columns_df = (
        delivery.files()
        .selectExpr("folder", "explode(header) AS column_name")
        .distinct()
    )
    return (
        columns_df.join(kind_counts, ["folder", "column_name"], "left")
        .fillna(0, count_columns)
        .selectExpr(
            "folder",
            "column_name",
            """CASE WHEN text_values > 0 THEN 'string'
                    WHEN date_values > 0
                        THEN if(integer_values + decimal_values = 0, 'date', 'string')
                    WHEN decimal_values > 0 THEN 'double'
                    WHEN integer_values > 0 THEN 'bigint'
                    ELSE 'string' END AS inferred_type""",
            *count_columns,
        )
    )


def build_inferred_schema(types_df: DataFrame, folder: str) -> StructType:
    """Build one folder's schema from an ``infer_types`` result, ordered by column name."""
    columns_df = types_df.filter(F.col("folder") == folder).select(
        "column_name", "inferred_type"
    )
    return StructType(
        [
            StructField(name, _INFERRED_TYPES[type_name])
            for name, type_name in sorted(columns_df.collect())
        ]
    )


def read_inferred(
    delivery: Delivery, folder: str, types_df: DataFrame | None = None
) -> DataFrame:
    """Read one folder with an inferred schema, dropping lines with the wrong number of fields."""
    schema = build_inferred_schema(
        infer_types(delivery) if types_df is None else types_df, folder
    )
    records = _parse_fields(delivery, schema, "folder").filter(
        (F.col("folder") == folder) & ~F.col("ragged")
    )
    return records.drop("folder", "ragged").toDF(*schema.names)
