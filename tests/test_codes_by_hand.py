"""Hand-computed test cases for code search, code pairs, saved vocabularies and claim cleaning."""

import datetime as dt

from claimrisk import schema
from claimrisk.plans import codes, features, patterns
from tests.made_up import (
    claim,
    make_csv_lines,
    make_file_lines,
    listed,
    patient,
    write_tables,
)


def test_code_search_ignores_dots_spaces_and_case(spark, tmp_path):
    # The malformed codes are synthetic.
    diagnoses = ["4 01.9", "v58.69", "４０１", "2501", None, "401401"]
    tables_dir = write_tables(
        tmp_path,
        inpatient_claims=[
            claim("C1", procedures=[3893, 3983], diagnosisgroupcode="02500")
        ],
        outpatient_claims=[claim("C1", provider="P2", diagnoses=diagnoses)],
        providers=listed(P1="Yes"),
    )
    matches_df = codes.claim_code_search(spark, tables_dir)
    matches_df = matches_df.select(
        "fragment", "inpatient", "code_column", "code", "plain_code", "label"
    )
    assert sorted(matches_df.collect()) == [
        ("250.0", 1, "diagnosisgroupcode", "02500", "02500", 1),
        ("38.9", 1, "clmprocedurecode_1", "3893", "3893", 1),
        ("401", 0, "clmdiagnosiscode_1", "4 01.9", "4019", None),
        ("401", 0, "clmdiagnosiscode_6", "401401", "401401", None),
        ("v58", 0, "clmdiagnosiscode_2", "v58.69", "V5869", None),
    ]


def test_code_pair_counts_once_per_claim_regardless_of_position(spark, tmp_path):
    claims = [
        claim(str(n), diagnoses=diagnoses)
        for n, diagnoses in enumerate(["ABA", "BaA", "B", "AA"])
    ]
    pairs_df = patterns.frequent_code_pairs(
        spark, write_tables(tmp_path, outpatient_claims=claims)
    )
    assert sorted(pairs_df.collect()) == [("A", "B", 2), ("A", "a", 1), ("B", "a", 1)]


def test_saved_vocabulary_is_applied_to_new_claims(spark, tmp_path):
    def run_job(name: str, diagnoses_per_claim: list[str], **options):
        tables_dir = write_tables(
            tmp_path / name,
            outpatient_claims=[
                claim(str(n), diagnoses=diagnoses)
                for n, diagnoses in enumerate(diagnoses_per_claim)
            ],
            beneficiaries=[patient("B1")],
            providers=listed(P1="No"),
        )
        return codes.learned_code_features(
            spark, tables_dir, f"{tables_dir}/out", **options
        )

    run_job("first", ["A", "B"])
    result_df = run_job(
        "later", ["AA", "AC", "C", ""], saved_list=f"{tmp_path}/first/out/learned"
    )
    expected_counts = {
        "A": 2,
        "B": 0,
        "other_diagcode": 2,
        "none_diagcode": 1,
        "none_phy": 4,
    }
    assert dict(result_df.select("item", "claims").collect()) == expected_counts


def test_ingested_claims_are_imputed_before_unmatched_patients_are_dropped(
    spark, tmp_path
):
    stay_dates = {
        "admissiondt": dt.date(2009, 2, 25),
        "dischargedt": dt.date(2009, 3, 2),
    }
    inpatient = [
        claim(
            "C1", diagnoses=["4019"], claimstartdt=dt.date(2009, 2, 28), **stay_dates
        ),
        claim("C2", "unknown", diagnoses=["311"], deductibleamtpaid=1068),
    ]
    outpatient = [
        claim("C3", provider="P2", diagnoses=["4019"]),
        claim("C4", diagnoses=["311"]),
    ]
    files = {
        "inpatient": make_csv_lines(schema.INPATIENT_SCHEMA.names, inpatient, "NA"),
        "outpatient": make_csv_lines(schema.OUTPATIENT_SCHEMA.names, outpatient),
        "beneficiaries": make_csv_lines(
            schema.BENEFICIARIES_SCHEMA.names,
            [patient("B1", ["cancer"], dob=dt.date(1939, 3, 1))],
        ),
    }
    lines = [
        line
        for folder, text in files.items()
        for line in make_file_lines(folder, "a.csv", text)
    ]
    clean_df = features.csv_bundle_clean_claims(
        spark, write_tables(tmp_path, delivery_lines=lines)
    )
    result_df = clean_df.select(
        "claimid", "deductibleamtpaid", "diagnosis_count", "chroniccond_cancer"
    )
    assert sorted(result_df.collect()) == [
        ("C1", 1068, 1, 1),
        ("C3", None, 1, 1),
        ("C4", None, 1, 1),
    ]
