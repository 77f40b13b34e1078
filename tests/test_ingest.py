"""Tests for CSV ingestion. All input lines are synthetic, and many are deliberately malformed."""

import datetime as dt
import gzip

import pytest

from claimrisk import schema
from claimrisk.errors import InputError
from claimrisk.plans import features, ingest
from claimrisk.sources.delivery import Delivery, unpack
from claimrisk.sources.warehouse import Warehouse
from tests.made_up import claim, make_csv_lines, make_file_lines, patient, write_tables
from tests.support import as_dict, assert_same_rows, get_executed_plan, settings


def _write_lines(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def test_rejected_lines_are_quarantined_with_file_text_and_reason(spark, tmp_path):
    _write_lines(
        tmp_path / "in/b.csv",
        ["Provider,ClaimID,BeneID", "P9,C1,B9", "P2,C2,B2"],
        "\r\n",
    )
    lines = [
        "﻿claimid,beneid,provider",
        "C1,B1,P1",
        "",
        "C3,NA,P1",
        "C1,B1,P1",
        "C4,B,P,x",
    ]
    _write_lines(tmp_path / "in/a 1.csv", lines)
    (tmp_path / "out.csv.gz").write_bytes(
        gzip.compress(b"claimid,beneid,provider\nC1,B5,P5\n")
    )
    paths = {"inpatient": f"{tmp_path}/in", "outpatient": f"{tmp_path}/out.csv.gz"}

    for _ in range(2):
        claims_df = ingest.load_claims(spark, paths, f"{tmp_path}/loaded")
    assert sorted(claims_df.select("inpatient", "claimid", "provider").collect()) == [
        (0, "C1", "P5"),
        (1, "C1", "P1"),
        (1, "C2", "P2"),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/loaded/quarantine/claims").drop(
        "folder"
    )
    assert sorted(quarantine_df.collect()) == [
        ("a 1.csv", 3, "", "field_count"),
        ("a 1.csv", 4, "C3,NA,P1", "missing_beneid"),
        ("a 1.csv", 5, "C1,B1,P1", "repeated_key"),
        ("a 1.csv", 6, "C4,B,P,x", "field_count"),
        ("b.csv", 2, "P9,C1,B9", "repeated_key"),
    ]


def test_header_and_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    path = _write_lines(tmp_path / "long.csv", ["N", *map(str, range(2, 3000))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        delivery = Delivery.from_paths(spark, {"numbers": path})
        assert delivery.blocks.count() > 10
        assert delivery.files().collect() == [("numbers", "long.csv", ["n"])]
        lines_by_number = as_dict(delivery.data_lines(), "line_no", "line_text")
    assert lines_by_number == {number: str(number) for number in range(2, 3000)}


def test_line_numbers_are_stable_without_shuffle_when_split_size_changes(
    spark, tmp_path
):
    path = _write_lines(tmp_path / "long.csv", ["N", *map(str, range(2, 3000))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = Delivery.from_paths(spark, {"numbers": path}).data_lines()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "hashpartitioning" not in get_executed_plan(lines_df)
    assert as_dict(lines_df, "line_no", "line_text") == {
        n: str(n) for n in range(2, 3000)
    }


def test_chunked_unpack_matches_whole_file_unpack(spark, awkward_tables, tmp_path):
    lines_df = Warehouse(spark, awkward_tables).read("delivery_lines")
    whole_paths = unpack(lines_df, f"{tmp_path}/whole", ["outpatient", "absent"])
    chunked_paths = unpack(
        lines_df, f"{tmp_path}/pieces", ["outpatient"], lines_per_piece=40
    )
    assert (
        list(whole_paths) == ["outpatient"]
        and len(list(tmp_path.glob("pieces/*/piece=*"))) > 8
    )
    assert_same_rows(
        *(
            Delivery.from_paths(spark, paths).records()
            for paths in (chunked_paths, whole_paths)
        )
    )


def test_read_table_auto_infers_schema(spark, tmp_path):
    _write_lines(
        tmp_path / "a.csv",
        ['Code,"Paid, in $",Day,a.b', "007,1,2009-01-31,5", "ragged"],
    )
    _write_lines(tmp_path / "b.csv", ['"paid, in $",CODE', "2.5,8", "NA,9"])
    result_df = ingest.read_table_auto(spark, str(tmp_path))
    assert dict(result_df.dtypes) == {
        "a.b": "bigint",
        "code": "string",
        "day": "date",
        "paid, in $": "double",
    }
    assert sorted(result_df.collect(), key=lambda row: row.code) == [
        (5, "007", dt.date(2009, 1, 31), 1.0),
        (None, "8", None, 2.5),
        (None, "9", None, None),
    ]


@pytest.fixture
def bundle(tmp_path) -> list[str]:
    files = {
        "inpatient": make_csv_lines(schema.INPATIENT_SCHEMA.names, [claim("C1")]),
        "outpatient": make_csv_lines(
            schema.OUTPATIENT_SCHEMA.names, [claim("C1"), claim("C2", provider="P2")]
        ),
        "beneficiaries": make_csv_lines(
            schema.BENEFICIARIES_SCHEMA.names, [patient("B1")]
        ),
        "providers": ["Provider", "P1", "P1"],
    }
    return [
        _write_lines(tmp_path / f"bundle/{name}.csv", lines)
        for name, lines in files.items()
    ]


def test_builds_features_from_csv_bundle_with_unlabelled_providers(
    spark, bundle, tmp_path
):
    features_df = features.prepare(spark, "both", bundle, f"{tmp_path}/features")
    assert features_df.select("provider", "claim_count", "duplicate").collect() == [
        ("P1", 2, 2)
    ]
    assert spark.read.parquet(f"{tmp_path}/features_ingest/verdict").first().usable


def test_bundle_without_data_is_reported_and_not_loaded(spark, bundle, tmp_path):
    _write_lines(tmp_path / "bundle/beneficiaries.csv", ["BeneID"])
    paths = {"outpatient": bundle[1], "beneficiaries": bundle[2]}
    with pytest.raises(InputError, match="no data for inpatient, beneficiaries"):
        features.bundle_features(spark, paths, f"{tmp_path}/out")
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "validation",
        "verdict",
    ]
    validation_result = spark.read.parquet(f"{tmp_path}/out/verdict").first()
    assert validation_result == (False, "inpatient,beneficiaries")


def test_rejects_empty_delivery(spark, empty_tables):
    with pytest.raises(InputError, match="unusable"):
        features.csv_bundle_features(spark, empty_tables)


def test_rejects_mixed_file_formats(spark, bundle, small_tables, tmp_path):
    with pytest.raises(InputError, match="all Parquet or all CSV"):
        inputs = [*bundle[:3], f"{small_tables}/providers.parquet"]
        ingest.load_dataset(spark, inputs, str(tmp_path))


def test_providers_input_is_required_unless_disabled(spark, bundle, tmp_path):
    with pytest.raises(InputError, match="expected 4 inputs"):
        features.prepare(spark, "both", bundle[:3], f"{tmp_path}/features")
    features.prepare(
        spark, "clean", bundle[:3], f"{tmp_path}/clean", with_providers=False
    )
    features_df = features.prepare(
        spark, "features", [f"{tmp_path}/clean"], f"{tmp_path}/features"
    )
    assert as_dict(features_df, "provider", "claim_count") == {"P1": 2, "P2": 1}


def test_validation_identifies_files_by_relative_path_and_reports_empty_files(
    spark, tmp_path
):
    _write_lines(tmp_path / "in/jan/list.csv", ["Provider", "P1", "P2"])
    _write_lines(tmp_path / "in/feb/list.csv", ["Provider", "P3", "P4", "P5"])
    _write_lines(tmp_path / "in/feb/no thing.csv", [])
    delivery = Delivery.from_paths(spark, {"providers": f"{tmp_path}/in"})
    report_df, _ = ingest.validate_bundle(delivery, f"{tmp_path}/out")
    assert sorted(report_df.select("file_name", "data_lines", "status").collect()) == [
        ("feb/list.csv", 3, "ok"),
        ("feb/no thing.csv", 0, "missing_columns"),
        ("jan/list.csv", 2, "ok"),
    ]


def test_unpack_preserves_long_non_ascii_file_name(spark, tmp_path):
    file_name = "амбулаторные_счета_за_январь_2009_" * 200 + ".csv"
    lines = make_file_lines(
        "outpatient", file_name, ["ClaimID,BeneID,Provider", "C1,B1,P1", "short"]
    )
    tables_dir = write_tables(tmp_path / "tables", delivery_lines=lines)
    assert ingest.csv_claims_ingest(spark, tables_dir, f"{tmp_path}/out").count() == 1
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/claims").first().file_name
        == file_name
    )
