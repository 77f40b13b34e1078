"""End-to-end CLI tests, from argument parsing to written output."""

import pandas as pd

from claimrisk.cli import main
from claimrisk.jobs import discover_jobs
from claimrisk.operators.ingest import BUNDLE_FOLDERS
from claimrisk.plans.ingest import unpack_delivery
from claimrisk.sources.warehouse import Warehouse


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert "provider_features" in discover_jobs() and all(
        line.endswith(".") for line in lines
    )


def test_run_command_applies_settings_and_saves_result(spark, small_tables, tmp_path):
    args = [
        "run",
        "flagged_volume_break_even",
        small_tables,
        "--save",
        f"{tmp_path}/result",
    ]
    assert main([*args, "--set", "claim_cost=1000"]) == 0
    assert pd.read_parquet(tmp_path / "result").break_even_claims.item() == 100


def test_invalid_input_exits_with_error_message(spark, small_tables, tmp_path, capsys):
    assert main(["run", "top_codes", small_tables, "--set", "colour=red"]) == 2
    assert "no setting colour" in capsys.readouterr().err
    assert main(["prepare", "both", small_tables, "--output", f"{tmp_path}/out"]) == 2
    assert "expected 4 inputs" in capsys.readouterr().err


def test_watch_command_ingests_available_files(spark, tmp_path):
    input_dirs = [tmp_path / "inpatient", tmp_path / "outpatient"]
    for input_dir in input_dirs:
        input_dir.mkdir()
    (input_dirs[1] / "monday.csv").write_text("ClaimID,BeneID,Provider\nC1,B1,P1\n")
    assert main(["watch", *map(str, input_dirs), "--output", f"{tmp_path}/out"]) == 0
    claims_df = spark.read.parquet(f"{tmp_path}/out/claims")
    assert claims_df.select("inpatient", "claimid").collect() == [(0, "C1")]


def test_train_bundle_and_score_commands_rank_providers(spark, small_tables, tmp_path):
    train_args = [
        "train",
        *Warehouse(spark, small_tables).raw_paths,
        "--output",
        f"{tmp_path}/risk",
    ]
    assert main([*train_args, "--case-cost", "1", "--miss-cost", "10"]) == 0
    report = pd.read_parquet(tmp_path / "risk/test_report").iloc[0]
    assert report.total_cost == report.fp + 10 * (report.fn - report.tp)

    feature_files = set((tmp_path / "risk/features").iterdir())
    assert main([*train_args, "--all-rows"]) == 0
    assert set((tmp_path / "risk/features").iterdir()) == feature_files

    input_dirs = unpack_delivery(spark, small_tables, *BUNDLE_FOLDERS).values()
    assert main(["bundle", *input_dirs, "--output", f"{tmp_path}/bundle"]) == 0
    score_args = ["score", f"{tmp_path}/risk/model", f"new={tmp_path}/bundle/features"]
    assert main([*score_args, "--output", f"{tmp_path}/ranking"]) == 0
    ranking = pd.read_parquet(tmp_path / "ranking").sort_values("place")
    assert set(ranking.origin) == {"new"} and ranking.score.is_monotonic_decreasing
