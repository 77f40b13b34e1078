"""Tests for claim cleaning, provider features and their entry point, using hand-computed values."""

import csv
import datetime as dt
import gzip
from pathlib import Path

import pytest

from claimrisk.errors import InputError
from claimrisk.operators import cleaning, codes
from claimrisk.operators.features import features_from_clean, features_from_raw
from claimrisk.operators.network import compute_provider_degrees
from claimrisk.plans import features
from claimrisk.sources.sinks import MANIFEST, read_csv
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import (
    DEFAULT_VOCABULARY,
    FEATURES,
    Vocabulary,
    map_flag_columns,
)
from tests.made_up import claim, listed, patient, write_tables
from tests.support import as_dict, assert_same_rows


def _make_claim(
    number,
    provider,
    person,
    start,
    end,
    physician,
    reimbursed,
    deductible,
    diagnoses,
    **columns,
):
    start, end = (dt.date.fromisoformat(f"2009-{day}") for day in (start, end))
    return claim(
        f"CLM{number}",
        f"BENE{person}",
        f"PRV{provider}",
        diagnoses,
        claimstartdt=start,
        claimenddt=end,
        admissiondt=start,
        dischargedt=end,
        attendingphysician=physician,
        inscclaimamtreimbursed=reimbursed,
        deductibleamtpaid=deductible,
        **columns,
    )


def _make_patient(number, birth_date, gender, state, renal="0", **columns):
    dob = dt.date.fromisoformat(birth_date)
    return patient(
        f"BENE{number}",
        dob=dob,
        gender=gender,
        state=state,
        renaldiseaseindicator=renal,
        **columns,
    )


def _make_case_tables() -> dict[str, list[dict]]:
    # All patients and claims are synthetic test data.
    code_pair = ["4019", "25000"]
    swapped_pair = ["25000", "4019"]
    inpatient_claims = [
        _make_claim(
            1,
            1,
            1,
            "02-28",
            "03-05",
            "PHY1",
            5000,
            1000,
            code_pair,
            clmadmitdiagnosiscode="4280",
        ),
        _make_claim(
            2,
            2,
            2,
            "06-14",
            "06-16",
            "PHY2",
            3000,
            None,
            code_pair,
            clmadmitdiagnosiscode="496",
        ),
    ]
    return {
        "inpatient_claims": [
            row | {"clmprocedurecode_1": 66} for row in inpatient_claims
        ],
        "outpatient_claims": [
            _make_claim(3, 1, 1, "02-27", "02-27", None, 100, 0, swapped_pair),
            _make_claim(4, 1, 3, "07-01", "07-03", "PHY1", 300, 0, []),
            _make_claim(5, 2, 2, "06-15", "06-15", "PHY2", 50, 0, []),
            _make_claim(6, 2, 3, "08-01", "08-01", "PHY3", 10, None, code_pair),
            _make_claim(7, 1, 9, "09-01", "09-01", "PHY4", 70, 0, swapped_pair),
            _make_claim(
                8, 1, 3, "10-01", "10-02", "PHY1", 200, 0, ["4019", None, "4019"]
            ),
        ],
        "beneficiaries": [
            _make_patient(
                1, "1940-02-29", 1, 5, "Y", conditions=["heartfailure", "ischemicheart"]
            ),
            _make_patient(2, "1950-06-15", 2, 10, dod=dt.date(2009, 12, 1)),
            _make_patient(3, "1930-01-01", 2, 7, conditions=["diabetes"]),
            _make_patient(4, "1945-05-05", 1, 7),
        ],
        "providers": listed(PRV1="Yes", PRV2="No"),
    }


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("case"), **_make_case_tables())
    )


def test_clean_claims(case):
    columns = "deductibleamtpaid age claim_days treatment_days diagnosis_count diag_4019 duplicate"
    rows = (
        cleaning.clean_claims(case.dataset)
        .select("claimid", *columns.split())
        .collect()
    )
    assert {row.claimid: row[1:] for row in rows} == {
        "CLM1": (1000, 69, 5, 5, 2, 1, 1),
        "CLM2": (1000, 58, 2, 2, 2, 1, 1),
        "CLM3": (0, 68, 0, 0, 2, 1, 0),
        "CLM4": (0, 79, 2, 0, 0, 0, 1),
        "CLM5": (0, 59, 0, 0, 0, 0, 1),
        "CLM6": (None, 79, 0, 0, 2, 1, 0),
        "CLM8": (0, 79, 1, 0, 2, 1, 0),
    }


def test_provider_features(case):
    first, second = features_from_raw(case.dataset).orderBy("provider").collect()
    expected = {
        "claim_count": (4, 3),
        "inpatient": (1, 1),
        "duplicate": (2, 2),
        "diagnosis_count": (6, 4),
        "diag_4019": (3, 2),
        "proc_66": (1, 1),
        "deceased": (0, 2),
        "renal": (2, 0),
        "state_5": (2, 0),
        "attphys_connections": (2, 2),
        "patient_connections": (2, 2),
        "inscclaimamtreimbursed": (1400, 1020),
        "deductibleamtpaid": (250, 500),
        "treatment_days": (1.25, 2 / 3),
        "claim_days": (2, 2 / 3),
        "age": (73.75, 196 / 3),
        "gender_flag": (0.5, 1),
        "num_chronic": (1.5, 1 / 3),
    }
    for name, values in expected.items():
        assert (first[name], second[name]) == pytest.approx(values), name


def test_code_fraud_rates(case):
    rates_df = codes.compute_fraud_rates(
        case.dataset.usable(case.claims), case.labelled, ["diagnosis"]
    )
    assert as_dict(rates_df, "code", "fraud_pct") == pytest.approx(
        {"4019": 400 / 6, "25000": 50}
    )


def test_lossless_table_keeps_unmatched_patients_and_claims(case):
    patient_ids = [
        row.beneid for row in cleaning.lossless_table(case.dataset).collect()
    ]
    assert len(patient_ids) == 9 and {"BENE4", "BENE9"} <= set(patient_ids)


def test_provider_degree_can_exclude_null_physician(case):
    degrees_df = compute_provider_degrees(
        case.dataset.usable(case.claims), count_missing=False
    )
    assert as_dict(degrees_df, "provider", "attphys_connections") == {
        "PRV1": 1,
        "PRV2": 2,
    }


def test_deductible_imputation_breaks_mode_ties_by_lowest_amount(spark):
    amounts = [
        (1, 9.0),
        (1, 9.0),
        (1, 4.0),
        (1, 4.0),
        (1, None),
        *[(0, 1.0)] * 3,
        (0, None),
    ]
    claims_df = spark.createDataFrame(
        amounts, "inpatient int, deductibleamtpaid double"
    )
    imputed = [
        row.deductibleamtpaid for row in cleaning.impute_deductible(claims_df).collect()
    ]
    assert imputed == [9, 9, 4, 4, 4, 1, 1, 1, None]


def test_feature_sets_have_expected_sizes():
    sizes = {
        "full": 49,
        "no_death": 48,
        "procedures": 43,
        "diagnoses": 32,
        "physicians": 44,
    }
    assert {
        name: len(set(DEFAULT_VOCABULARY.features(name))) for name in sizes
    } == sizes
    with pytest.raises(InputError, match="unknown feature set"):
        DEFAULT_VOCABULARY.features("everything")


def test_rejects_codes_with_colliding_column_names():
    with pytest.raises(InputError, match="diag_v1"):
        map_flag_columns("diag", ["V1", "v1"])


def test_custom_vocabulary_supports_long_and_empty_code_lists(case):
    diagnoses = (*(f"X{number}" for number in range(70)), "it's", "25000")
    vocabulary = Vocabulary(
        (), diagnoses, procedures=(), states=(7,), physicians=("PHY3",)
    )
    features_df = features_from_raw(case.dataset, "physicians", vocabulary)
    rows = features_df.select(
        "provider", "diag_25000", "diag_x69", "phy_1", "phy_2"
    ).collect()
    assert sorted(rows) == [("PRV1", 2, 0, 0, 0), ("PRV2", 2, 0, 1, 0)]


def test_features_from_raw_and_clean_claims_match(spark, awkward_tables):
    dataset = Warehouse(spark, awkward_tables).dataset
    from_clean_df = features_from_clean(cleaning.clean_claims(dataset), "physicians")
    assert_same_rows(features_from_raw(dataset, "physicians"), from_clean_df)


def test_staged_prepare_matches_single_run(spark, awkward_tables, tmp_path):
    warehouse = Warehouse(spark, awkward_tables)
    clean_df = features.prepare(
        spark, "clean", warehouse.raw_paths, f"{tmp_path}/clean"
    )
    assert_same_rows(clean_df, cleaning.clean_claims(warehouse.dataset))
    staged_df = features.prepare(
        spark, "features", [f"{tmp_path}/clean"], f"{tmp_path}/staged"
    )
    assert_same_rows(
        staged_df, features.prepare(spark, "both", warehouse.raw_paths, f"{tmp_path}/f")
    )


def test_rerun_overwrites_feature_csv(spark, case, tmp_path):
    for feature_set in ("full", "diagnoses"):
        features.provider_features(spark, case.folder, f"{tmp_path}/out", feature_set)
    files = [list(csv.reader(path.open())) for path in (tmp_path / "out").glob("*.csv")]
    assert {tuple(lines[0][1:]) for lines in files} == {
        DEFAULT_VOCABULARY.features("diagnoses")
    }
    assert sum(len(lines) - 1 for lines in files) == 2


def test_prepare_rejects_invalid_inputs(spark, case, empty_tables, tmp_path):
    paths = case.raw_paths
    invalid_cases = [
        ("everything", paths, "unknown mode"),
        ("both", paths[:3], "expected 4 inputs"),
        ("features", paths, "expected 1 inputs"),
        ("clean", [*paths[:3], f"{case.folder}/absent"], "providers is missing"),
        ("both", [f"{empty_tables}/inpatient_claims.parquet", *paths[1:]], "is empty"),
        ("both", [paths[1], paths[0], *paths[2:]], "lacks admissiondt"),
        ("features", [case.folder], "not written to the end"),
    ]
    for mode, inputs, expected_error in invalid_cases:
        with pytest.raises(InputError, match=expected_error):
            features.prepare(spark, mode, inputs, f"{tmp_path}/out")
    with pytest.raises(InputError, match="overlaps"):
        features.prepare(spark, "both", paths, case.folder)
    assert not (tmp_path / "out").exists()


def test_staged_claims_are_reused_only_if_complete_and_inputs_unchanged(
    spark, tmp_path
):
    rows_by_table = _make_case_tables()
    tables_dir = write_tables(tmp_path / "tables", **rows_by_table)
    staging_dir = tmp_path / "out/clean_claims"

    def run_job() -> tuple[set[Path], dict]:
        result_df = features.provider_features_staged(
            spark, tables_dir, f"{tmp_path}/out"
        )
        assert tuple(result_df.columns[1:]) == FEATURES
        return set(staging_dir.glob("*.csv")), as_dict(
            result_df, "provider", "claim_count"
        )

    first_files, first_counts = run_job()
    assert run_job() == (first_files, first_counts)

    (staging_dir / MANIFEST).unlink()
    second_files, second_counts = run_job()
    assert second_counts == first_counts and not second_files & first_files

    write_tables(tmp_path / "tables", **rows_by_table | {"inpatient_claims": []})
    assert run_job()[1] == {"PRV1": 3, "PRV2": 2}


def test_export_can_fill_missing_codes(spark, case, tmp_path):
    result_df = features.exploration_table(
        spark, case.folder, f"{tmp_path}/x", spell_out_missing=True
    )
    for df, expected in ((result_df, None), (read_csv(spark, f"{tmp_path}/x"), "None")):
        row = df.filter("claimid = 'CLM3'").first()
        assert (row.attendingphysician, row.clmprocedurecode_1, row.dod) == (
            expected,
            expected,
            None,
        )


def test_physician_list_is_written_and_can_be_overridden(spark, case, tmp_path):
    features.provider_physician_features(spark, case.folder, str(tmp_path))
    ranked_df = spark.read.parquet(f"{tmp_path}/physicians")
    assert as_dict(ranked_df, "place", "physician") == {1: "PHY1", 2: "PHY2", 3: "PHY3"}
    features_df = features.provider_physician_features(
        spark, case.folder, physicians=["PHY2"]
    )
    assert as_dict(features_df, "provider", "phy_1") == {"PRV1": 0, "PRV2": 2}


def test_staged_claims_are_gzipped_above_size_threshold(
    spark, case, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "_PLAIN_CSV_CLAIM_BYTES", 0)
    uncompressed_df = features.provider_features_staged(
        spark, case.folder, f"{tmp_path}/a", compress=False
    )
    assert_same_rows(
        features.provider_features_staged(spark, case.folder, f"{tmp_path}/b"),
        uncompressed_df,
    )
    for run_dir, suffix in (("a", ".csv"), ("b", ".gz")):
        assert {
            path.suffix for path in tmp_path.glob(f"{run_dir}/clean_claims/part-*")
        } == {suffix}


def test_large_export_is_gzipped_without_data_loss(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "_PLAIN_CSV_CLAIM_BYTES", 0)
    result_df = features.exploration_table(spark, awkward_tables, f"{tmp_path}/x")
    assert_same_rows(
        result_df, cleaning.lossless_table(Warehouse(spark, awkward_tables).dataset)
    )
    texts = (
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("x/part-*")
    )
    assert {text.partition("\n")[0] for text in texts} == {",".join(result_df.columns)}
