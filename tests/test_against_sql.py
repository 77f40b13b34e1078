"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from claimrisk.plans import (
    codes,
    codes_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    fraud_profile,
    fraud_profile_sql,
    ingest,
    ingest_sql,
    network,
    network_sql,
    patterns,
    patterns_sql,
    quality,
    quality_sql,
    training_data,
    training_data_sql,
    updates,
    updates_sql,
    utilization,
    utilization_sql,
)
from claimrisk.streaming import claims, landing, messages, results_sql, totals
from tests.support import assert_same_rows, run_sql, started_jobs

SQL_BY_JOB = {
    features.provider_features: features_sql.PROVIDER_FEATURES_SQL,
    features.provider_features_staged: features_sql.ALL_PROVIDER_FEATURES_SQL,
    features.csv_bundle_features: features_sql.DELIVERED_FEATURES_SQL,
    features.csv_bundle_clean_claims: features_sql.DELIVERED_CLEAN_CLAIMS_SQL,
    features.exploration_table: features_sql.EXPLORATION_TABLE_SQL,
    features.provider_physician_features: features_sql.PHYSICIAN_FEATURES_SQL,
    features.claims_preprocess: features_sql.CLEAN_CLAIMS_SQL,
    features.claim_indicators: features_sql.CLAIM_INDICATORS_SQL,
    features.physician_feature_set: features_sql.PHYSICIAN_FEATURE_SET_SQL,
    ingest.csv_bundle_validation: ingest_sql.FILE_VALIDATION_SQL,
    ingest.csv_claims_ingest: ingest_sql.DELIVERED_CLAIMS_SQL,
    ingest.csv_beneficiaries_ingest: ingest_sql.DELIVERED_BENEFICIARIES_SQL,
    ingest.csv_inferred_schema: ingest_sql.INFERRED_TYPES_SQL,
    quality.null_profile: quality_sql.NULL_PROFILE_SQL,
    quality.distinct_profile: quality_sql.DISTINCT_PROFILE_SQL,
    quality.category_values: quality_sql.CATEGORY_VALUES_SQL,
    quality.join_coverage_audit: quality_sql.JOIN_COVERAGE_SQL,
    utilization.deductible_distribution: utilization_sql.DEDUCTIBLE_DISTRIBUTION_SQL,
    utilization.claims_by_calendar: utilization_sql.CLAIMS_BY_CALENDAR_SQL,
    utilization.claims_by_age: utilization_sql.CLAIMS_BY_AGE_SQL,
    utilization.chronic_burden_distribution: utilization_sql.CHRONIC_BURDEN_SQL,
    utilization.beneficiary_rollup: utilization_sql.BENEFICIARY_ROLLUP_SQL,
    utilization.most_admitted_patients: utilization_sql.MOST_ADMITTED_PATIENTS_SQL,
    utilization.shared_entities: utilization_sql.SHARED_ENTITIES_SQL,
    fraud_profile.class_balance_weights: fraud_profile_sql.CLASS_BALANCE_SQL,
    fraud_profile.segment_fraud_share: fraud_profile_sql.SEGMENT_FRAUD_SHARE_SQL,
    fraud_profile.flagged_provider_claims: fraud_profile_sql.FLAGGED_PROVIDER_CLAIMS_SQL,
    fraud_profile.feature_class_means: fraud_profile_sql.FEATURE_CLASS_MEANS_SQL,
    fraud_profile.provider_box_stats: fraud_profile_sql.PROVIDER_BOX_STATS_SQL,
    fraud_profile.feature_correlation: fraud_profile_sql.FEATURE_CORRELATION_SQL,
    fraud_profile.flagged_volume_break_even: fraud_profile_sql.BREAK_EVEN_SQL,
    fraud_profile.duplicates_by_provider: fraud_profile_sql.DUPLICATES_BY_PROVIDER_SQL,
    fraud_profile.duplicate_claim_groups: fraud_profile_sql.DUPLICATE_GROUPS_SQL,
    codes.frequent_group_and_admit_codes: codes_sql.FREQUENT_GROUP_AND_ADMIT_CODES_SQL,
    codes.frequent_slot_values: codes_sql.FREQUENT_SLOT_VALUES_SQL,
    codes.top_codes: codes_sql.TOP_CODES_SQL,
    codes.code_fraud_rates: codes_sql.CODE_FRAUD_RATES_SQL,
    codes.high_risk_codes: codes_sql.HIGH_RISK_CODES_SQL,
    codes.claim_code_risk_encoding: codes_sql.CODE_RISK_ENCODING_SQL,
    codes.provider_code_risk_leave_out: codes_sql.LEAVE_OUT_RISK_SQL,
    codes.claim_code_search: codes_sql.CODE_SEARCH_SQL,
    codes.learned_code_features: codes_sql.LEARNED_CODE_FEATURES_SQL,
    patterns.diagnosis_itemsets: patterns_sql.DIAGNOSIS_ITEMSETS_SQL,
    patterns.diagnosis_rules: patterns_sql.DIAGNOSIS_RULES_SQL,
    patterns.condition_rules: patterns_sql.CONDITION_RULES_SQL,
    patterns.physician_rules: patterns_sql.PHYSICIAN_RULES_SQL,
    patterns.frequent_code_pairs: patterns_sql.FREQUENT_CODE_PAIRS_SQL,
    network.provider_edges: network_sql.PROVIDER_EDGES_SQL,
    network.network_degrees: network_sql.NETWORK_DEGREES_SQL,
    network.claims_with_degrees: network_sql.CLAIMS_WITH_DEGREES_SQL,
    network.providers_sharing_physicians: network_sql.PROVIDER_OVERLAPS_SQL,
    network.provider_network_components: network_sql.PROVIDER_COMPONENTS_SQL,
    network.hops_to_flagged_provider: network_sql.HOPS_TO_FLAGGED_SQL,
    training_data.standardized_features: training_data_sql.STANDARDIZED_FEATURES_SQL,
    training_data.nearest_neighbour_labels: training_data_sql.NEIGHBOUR_VOTES_SQL,
    evaluation.confusion_cost_cells: evaluation_sql.CONFUSION_COST_CELLS_SQL,
    evaluation.model_scorecard: evaluation_sql.MODEL_SCORECARD_SQL,
    evaluation.per_class_report: evaluation_sql.PER_CLASS_REPORT_SQL,
    evaluation.model_roc_curve: evaluation_sql.ROC_CURVE_SQL,
    evaluation.model_pr_curve: evaluation_sql.PRECISION_RECALL_CURVE_SQL,
    evaluation.model_curve_areas: evaluation_sql.CURVE_AREAS_SQL,
    evaluation.cheapest_threshold: evaluation_sql.CHEAPEST_THRESHOLD_SQL,
    evaluation.majority_vote: evaluation_sql.MAJORITY_VOTE_SQL,
    updates.claims_feed_merge: updates_sql.MERGED_CLAIMS_SQL,
    updates.provider_features_refresh: updates_sql.REFRESHED_FEATURES_SQL,
    landing.stream_csv_claims_ingest: results_sql.FILE_LEDGER_SQL,
    messages.stream_claim_enrichment: results_sql.ENRICHED_MESSAGES_SQL,
    messages.stream_high_risk_alerts: results_sql.HIGH_RISK_ALERTS_SQL,
    claims.stream_latest_claims: results_sql.LATEST_CLAIMS_SQL,
    claims.stream_duplicate_flags: results_sql.DUPLICATE_FLAGS_SQL,
    claims.stream_weekly_volume: results_sql.WEEKLY_VOLUME_SQL,
    totals.stream_provider_totals: results_sql.PROVIDER_TOTALS_SQL,
}


@pytest.fixture(scope="module")
def started(request, spark, small_tables, awkward_tables, empty_tables):
    def run_job(job) -> dict:
        # An empty bundle is rejected; the ingest tests cover that case.
        empty_dirs = [] if job is features.csv_bundle_features else [empty_tables]
        input_dirs = [small_tables, awkward_tables, *empty_dirs]
        return {
            tables_dir: job(spark, tables_dir).toArrow() for tables_dir in input_dirs
        }

    with started_jobs(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    started, empty_tables, job
):
    for tables_dir, result in started[job].result().items():
        print("comparing on", tables_dir)
        assert len(result) > 0 or tables_dir == empty_tables
        assert_same_rows(result, run_sql(SQL_BY_JOB[job], tables_dir))
