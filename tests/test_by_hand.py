"""Test report jobs on seven synthetic claims against hand-computed expected results."""

import datetime as dt
from typing import NamedTuple

import pytest

from claimrisk.plans import (
    codes,
    evaluation,
    fraud_profile,
    network,
    patterns,
    quality,
    utilization,
)
from claimrisk.streaming import claims, messages
from tests.made_up import claim, listed, make_message, patient, write_tables
from tests.support import started_jobs


def _make_claim(
    claimid,
    beneid,
    provider,
    day,
    reimbursed,
    deductible,
    physician,
    diagnoses,
    **columns,
):
    return claim(
        *(claimid, beneid, provider, diagnoses),
        claimstartdt=day and dt.date(2009, 1, 1) + dt.timedelta(day - 1),
        inscclaimamtreimbursed=reimbursed,
        deductibleamtpaid=deductible,
        attendingphysician=physician,
        **columns,
    )


_INPATIENT_FIELDS = {"procedures": [66], "diagnosisgroupcode": "000"}
_SCORES = {
    "m": [("P1", 0.5), ("P1", 0.5), ("P2", 0.9), ("P3", 0.1), ("P4", 0.8)],
    "n": [("P1", 0.7), ("P2", None), ("P4", 0.6)],
}
TABLES = {
    # 5 January 2009 was a Monday. Patient B9 and provider P9 have no match in the dimension tables.
    "inpatient_claims": [
        _make_claim(
            "I1",
            "B1",
            "P1",
            5,
            1000,
            1068,
            "D1",
            "XXX",
            clmadmitdiagnosiscode="A",
            **_INPATIENT_FIELDS,
        ),
        _make_claim("I2", "B2", "P2", 12, 3000, None, "D2", "Y"),
        _make_claim(
            "I3",
            "B1",
            "P1",
            33,
            None,
            0,
            None,
            "XXX",
            clmadmitdiagnosiscode="B",
            **_INPATIENT_FIELDS,
        ),
    ],
    "outpatient_claims": [
        _make_claim("O1", "B1", "P1", 6, 200, 10, "D1", "Y", otherphysician="D2"),
        _make_claim("O2", "B2", "P4", None, 50, 10, "D1", [None, "Y"]),
        _make_claim("O3", "B9", "P2", 6, 7, 0, "D3", "X"),
        _make_claim("O4", "B2", "P9", 7, 100, None, None, "Y"),
    ],
    "beneficiaries": [
        patient(
            "B1", ["cancer", "stroke", "diabetes"], dob=dt.date(1939, 12, 1), gender=1
        )
        | {"state": 5, "county": 10, "race": 1, "ipannualreimbursementamt": 1000},
        patient(
            "B2", ["cancer"], dob=dt.date(1939, 11, 1), gender=2, state=7, county=10
        ),
        patient("B3", dob=dt.date(1929, 6, 1), dod=dt.date(2009, 6, 1), gender=2),
    ],
    "providers": listed(P1="Yes", P2="No", P3="No", P4="yes"),
    "screening_scores": [
        {"model_name": model, "provider": provider, "score": score}
        for model, scores in _SCORES.items()
        for provider, score in scores
    ],
    "claim_feed": [
        make_message(3, 20, _make_claim("C1", "B1", "P2", 12, 7, 0, None, "")),
        *[make_message(1, 10, _make_claim("C1", "B1", "P1", 7, 5, 0, None, ""))] * 2,
        make_message(2, 20, _make_claim("C1", "B9", "P1", 11, 6, 0, None, "")),
    ],
}


class ExpectedResult(NamedTuple):
    """Expected ``rows`` of a job's output after an optional filter and column selection."""

    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


_B1 = ("B1", 3, 2, 600, 1068, 70, 3, 1000, None)
_B2 = ("B2", 3, 1, 1050, 0, 70, 1, None, None)

EXPECTED = {
    quality.null_profile: ExpectedResult(
        [
            ("deductibleamtpaid", "double", 7, 2, 200 / 7),
            ("dischargedt", "date", 7, 7, 100),
        ]
        + [("diagnosisgroupcode", "string", 7, 5, 500 / 7)],
        "table_name = 'all_claims' AND column_name LIKE 'd%'",
        "column_name data_type row_count null_count null_pct",
    ),
    quality.distinct_profile: ExpectedResult(
        [("claimid", 7, True), ("beneid", 3, False), ("provider", 4, False)]
        + [("attendingphysician", 4, False), ("clmadmitdiagnosiscode", 3, False)],
        "table_name = 'all_claims'",
        "column_name distinct_count is_key",
    ),
    quality.category_values: ExpectedResult(
        [
            ("providers", "potentialfraud", *count)
            for count in (("Yes", 1), ("No", 2), ("yes", 1))
        ],
        "table_name = 'providers'",
    ),
    quality.join_coverage_audit: ExpectedResult(
        [("beneid", "matched", 2, 6, 4350), ("provider", "matched", 3, 6, 4257)]
        + [("beneid", "unlisted", 1, 1, 7), ("provider", "unlisted", 1, 1, 100)]
        + [("beneid", "unused", 1, 0, 0), ("provider", "unused", 1, 0, 0)]
    ),
    utilization.deductible_distribution: ExpectedResult(
        [(1, 0, 1, 50, True), (1, 1068, 1, 50, False)]
        + [(0, 10, 2, 200 / 3, True), (0, 0, 1, 100 / 3, False)]
    ),
    utilization.claims_by_calendar: ExpectedResult(
        [(1, "January", "Monday", 2, 3), (1, "February", "Monday", 1, 3)]
        + [(0, "January", "Tuesday", 2, 2), (0, "January", "Wednesday", 1, 1)]
    ),
    utilization.claims_by_age: ExpectedResult([(70, 2, 6, 2, 1), (80, 1, 0, 0, 2)]),
    utilization.chronic_burden_distribution: ExpectedResult(
        [(1, 3, 2, 1, 0), (1, 1, 1, 1, 0), (1, 0, 0, 0, 1)]
        + [(0, 3, 1, 1, 0), (0, 1, 2, 1, 0), (0, 0, 0, 0, 1)]
    ),
    utilization.beneficiary_rollup: ExpectedResult(
        [
            _B1,
            _B2,
            ("B3", 0, 0, None, 0, 80, 0, None, None),
            ("B9", 1, 0, 7, 0, *[None] * 4),
        ]
    ),
    utilization.most_admitted_patients: ExpectedResult([(*_B1, 1), (*_B2, 2)]),
    utilization.shared_entities: ExpectedResult(
        [("physician", "D1", 1, 2), ("provider", "P1", 2, 1), ("provider", "P2", 1, 1)]
        + [("patient", "B1", 2, 1), ("patient", "B2", 1, 2)]
    ),
    fraud_profile.class_balance_weights: ExpectedResult(
        [("provider", 1, 1, 100 / 3, 1.5, 2), ("provider", 0, 2, 200 / 3, 0.75, 0.5)]
        + [("claim", 1, 3, 60, 5 / 6, 2 / 3), ("claim", 0, 2, 40, 1.25, 1.5)]
    ),
    fraud_profile.segment_fraud_share: ExpectedResult(
        [
            ("inpatient", 1, 3, 2, 200 / 3, 200 / 3, 100),
            ("inpatient", 0, 1, 1, 100, 100 / 3, 0),
        ]
        + [("state", 5, 3, 3, 100, 100, 0), ("state", 7, 1, 0, 0, 0, 100)]
        + [("county", 10, 4, 3, 75, 100, 100), ("race", 1, 3, 3, 100, 100, None)]
    ),
    fraud_profile.flagged_provider_claims: ExpectedResult(
        [("I1", 1), ("O1", 2), ("I3", 3)], columns="claimid claim_no"
    ),
    fraud_profile.feature_class_means: ExpectedResult(
        [("claim_count", 1, 1, 3, 1), ("claim_count", 0, 1, 1, -1)]
        + [("age", 1, 1, 69, 0), ("age", 0, 1, 69, 0)],
        "feature IN ('claim_count', 'age')",
    ),
    fraud_profile.provider_box_stats: ExpectedResult(
        [
            ("deductibleamtpaid", 1, 1, *[1078 / 3] * 5, 0),
            ("deductibleamtpaid", 0, 1, *[0] * 6),
        ],
        "feature = 'deductibleamtpaid'",
    ),
    fraud_profile.feature_correlation: ExpectedResult(
        [("claim_count", "inpatient", 3, 3**0.5 / 2), ("age", "inpatient", 2, None)],
        "feature_a IN ('claim_count', 'age') AND feature_b = 'inpatient'",
    ),
    fraud_profile.duplicates_by_provider: ExpectedResult(
        [("P1", 1, 3, 3, 100), ("P2", 0, 1, 1, 100), ("P3", 0, 0, 0, None)]
        + [("P4", None, 1, 0, 0), ("P9", None, 1, 1, 100)]
    ),
    fraud_profile.duplicate_claim_groups: ExpectedResult(
        [("X", 1, 2, 1, 1, 1000, "I1"), ("Y", 0, 3, 3, 2, 3300, "I2")],
        columns="clmdiagnosiscode_1 has_admit_code claims provider_count patient_count reimbursed"
        " first_claimid",
    ),
    codes.frequent_group_and_admit_codes: ExpectedResult(
        [
            ("group", "000", 2, 200 / 3),
            ("admit", "A", 1, 100 / 7),
            ("admit", "B", 1, 100 / 7),
        ]
    ),
    codes.frequent_slot_values: ExpectedResult(
        [
            ("X", 1, 3 / 7),
            ("Y", 1, 3 / 7),
            ("D1", 1, 3 / 7),
            ("D2", 1, 1 / 7),
            ("D3", 1, 1 / 7),
        ],
        columns="item best_slot share",
    ),
    codes.top_codes: ExpectedResult(
        [("diagnosis", 1, "X", 7, 700 / 11), ("diagnosis", 2, "Y", 4, 400 / 11)]
        + [
            ("procedure", 1, "66", 2, 100),
            ("admit", 1, "A", 1, 50),
            ("admit", 2, "B", 1, 50),
        ]
    ),
    codes.high_risk_codes: ExpectedResult([("X", 7, 6, 600 / 7, 1)]),
    codes.learned_code_features: ExpectedResult(
        [
            ("X", 2, 3, 1),
            ("Y", 1, 3, 1),
            ("D1", 2, 3, 1),
            ("D2", 1, 3, 1),
            ("none_phy", 1, 3, 1),
        ],
        "provider = 'P1' AND claims > 0",
        "item claims claim_count label",
    ),
    patterns.condition_rules: ExpectedResult(
        [
            ("chroniccond_cancer", 0.75, 1, 0, 1),
            ("chroniccond_stroke", 1, 4 / 3, 3 / 16, None),
        ]
        + [("chroniccond_cancer|chroniccond_stroke", 1, 4 / 3, 3 / 16, None)],
        "consequent = 'potentialfraud'",
        "antecedent confidence lift leverage conviction",
    ),
    network.provider_edges: ExpectedResult(
        [("physician", "P1", "D1", 2, 1), ("physician", "P1", "None", 1, 1)]
        + [("patient", "P1", "B1", 3, 2)],
        "provider = 'P1'",
    ),
    network.network_degrees: ExpectedResult(
        [("P1", 1), ("P2", 2), ("P4", 1), ("P9", 1), ("B1", 1), ("B2", 3), ("B9", 1)],
        "network = 'patient'",
        "node degree",
    ),
    evaluation.confusion_cost_cells: ExpectedResult(
        [("m", "TN", 1, 1 / 3, 0.5, 0), ("m", "FP", 1, 1 / 3, 0.5, 100_000)]
        + [("m", "FN", 1, 1 / 3, 1, 589_000), ("m", "TP", 0, 0, 0, 0)],
        "model_name = 'm'",
    ),
    evaluation.per_class_report: ExpectedResult(
        [("m", "negative", 0.5, 0.5, 0.5, 2), ("m", "positive", 0, 0, 0, 1)]
        + [
            ("m", "macro", 0.25, 0.25, 0.25, 3),
            ("m", "weighted", 1 / 3, 1 / 3, 1 / 3, 3),
        ],
        "model_name = 'm'",
    ),
    evaluation.model_pr_curve: ExpectedResult(
        [("m", 0, None, 0, 0, 1, 0), ("m", 1, 0.9, 0, 1, 0, 0)]
        + [("m", 2, 0.5, 1, 1, 0.5, 1), ("m", 3, 0.1, 1, 2, 1 / 3, 1)],
        "model_name = 'm'",
    ),
    evaluation.cheapest_threshold: ExpectedResult(
        [("m", 589_000, 0.5, 1, 1, 0, -489_000), ("m", 3_800, None, 0, 0, 1, 3_800)],
        "model_name = 'm'",
    ),
    evaluation.majority_vote: ExpectedResult(
        [("P1", 2, 1, 0), ("P2", 1, 1, 1), ("P3", 1, 0, 0), ("P4", 2, 2, 1)]
    ),
    network.claims_with_degrees: ExpectedResult(
        [(claimid, 2, 1) for claimid in ("I1", "I3", "O1")]
        + [(claimid, 1, 1) for claimid in ("I2", "O2", "O4")],
        columns="claimid attphys_connections patient_connections",
    ),
    codes.claim_code_risk_encoding: ExpectedResult(
        [
            ("I1", 600 / 7, 600 / 7, None),
            ("I3", 600 / 7, 600 / 7, None),
            ("O2", None, 50, None),
        ]
        + [("O3", 600 / 7, None, None)]
        + [(claimid, 50, None, None) for claimid in ("I2", "O1", "O4")],
        columns="claimid risk_1 risk_2 risk_4",
    ),
    codes.provider_code_risk_leave_out: ExpectedResult(
        [
            ("P1", 7, 7, 0, 0),
            ("P2", 2, 2, 100, 100),
            ("P4", 1, 1, 50, 50),
            ("P9", 1, 1, 50, 50),
        ]
    ),
    claims.stream_latest_claims: ExpectedResult(
        [("C1", "P2", 3)], columns="claimid provider feed_id"
    ),
    claims.stream_weekly_volume: ExpectedResult(
        [("P1", dt.date(2009, 1, 5), 2, 1, 10), ("P2", dt.date(2009, 1, 12), 1, 1, 9)]
    ),
    messages.stream_claim_enrichment: ExpectedResult(
        [(1, 1, 69), (2, 1, None), (3, 0, 69)], columns="feed_id label age"
    ),
}


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    tables_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)

    def run_job(job) -> list[tuple]:
        _, condition, columns = EXPECTED[job]
        result_df = job(spark, tables_dir).filter(condition).select(columns.split())
        return [tuple(row) for row in result_df.collect()]

    with started_jobs(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_result(started, job):
    actual = started[job].result()
    expected = EXPECTED[job].rows
    assert len(actual) == len(expected), actual
    assert all(pytest.approx(row) in actual for row in expected), actual
