"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.errors import InputError
from claimrisk.jobs import discover_jobs, summary
from claimrisk.operators.ingest import BUNDLE_FOLDERS, CLAIM_FOLDERS
from claimrisk.operators.metrics import CASE_COST, PROVIDER_LOSS, CostMatrix
from claimrisk.plans import features, risk
from claimrisk.plans.ingest import read_table_auto, require_inputs
from claimrisk.session import build_session
from claimrisk.sources.sinks import write_table
from claimrisk.streaming.landing import landing_job
from claimrisk.vocabulary import FEATURE_SETS

_RAW_INPUTS = "inpatient claims, outpatient claims, beneficiaries and providers, as CSV or Parquet"


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _parse_assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    settings = dict(options.set) | (
        {"output": options.output} if options.output else {}
    )
    supported = list(inspect.signature(job).parameters)[2:]
    for name in settings:
        if name not in supported:
            raise InputError(
                f"{options.job} has no setting {name}; it has {supported or 'none'}"
            )
    result = job(spark, options.tables, **settings)
    return write_table(result, options.save) if options.save else result


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return features.prepare(
        spark,
        options.mode,
        options.inputs,
        options.output,
        options.feature_set,
        with_providers=not options.no_provider_list,
    )


def _bundle(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    require_inputs(spark, options.inputs, BUNDLE_FOLDERS)
    input_dirs = dict(zip(BUNDLE_FOLDERS, options.inputs))
    return features.bundle_features(spark, input_dirs, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if options.all_rows:
        risk.train_on_all(spark, options.inputs, options.output)
        return None
    cost_matrix = CostMatrix(
        fp=options.case_cost, fn=options.miss_cost, tp=-options.miss_cost
    )
    risk.train_and_evaluate(spark, options.inputs, options.output, prices=cost_matrix)
    return spark.read.parquet(f"{options.output}/test_report")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = {origin: read_table_auto(spark, path) for origin, path in options.features}
    return risk.rank_providers(spark, options.model, tables, options.output).orderBy(
        "place"
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    require_inputs(spark, options.inputs, CLAIM_FOLDERS)
    job = landing_job(spark, dict(zip(CLAIM_FOLDERS, options.inputs)), options.output)
    job.start(options.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimrisk", description="Claim analytics and provider risk."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' accepts")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output", required=name != "run", help="the folder to write to"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run_job, "run one job on a folder of tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("tables", help="the folder that holds the Parquet tables")
    run.add_argument(
        "--save", help="also write the job's result to this Parquet folder"
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )

    prepare = add_command(
        "prepare", _prepare, "clean claims, build provider features, or both"
    )
    prepare.add_argument("mode", choices=features.MODES)
    prepare.add_argument(
        "inputs", nargs="+", help=f"{_RAW_INPUTS}; or the folder 'clean' wrote"
    )
    prepare.add_argument("--feature-set", choices=FEATURE_SETS, default="full")
    prepare.add_argument(
        "--no-provider-list",
        action="store_true",
        help="take three inputs and keep all providers",
    )

    bundle = add_command(
        "bundle", _bundle, "validate and load a CSV bundle, and build its features"
    )
    bundle.add_argument(
        "inputs", nargs="+", help=f"the folders {', '.join(BUNDLE_FOLDERS)}"
    )

    train = add_command(
        "train", _train, "train, evaluate, cost and save the fraud model"
    )
    train.add_argument("inputs", nargs="+", help=_RAW_INPUTS)
    train.add_argument(
        "--all-rows", action="store_true", help="hold nothing out for testing"
    )
    train.add_argument(
        "--case-cost", type=int, default=CASE_COST, help="price of a false alarm"
    )
    train.add_argument(
        "--miss-cost", type=int, default=PROVIDER_LOSS, help="price of a miss"
    )

    score = add_command("score", _score, "rank providers with a saved model")
    score.add_argument("model", help="the folder 'model' that 'train' wrote")
    score.add_argument(
        "features", nargs="+", type=_parse_assignment, metavar="ORIGIN=FEATURES"
    )

    watch = add_command("watch", _watch, "load claim CSV files as they land")
    watch.add_argument(
        "inputs", nargs="+", help="the inpatient and the outpatient folder"
    )
    watch.add_argument(
        "--every", help="keep running, such as '1 minute'; else stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        sys.stdout.write(
            "".join(
                f"{name:34}{summary(job)}\n" for name, job in discover_jobs().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimrisk").setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except InputError as error:
        print(f"claimrisk: {error}", file=sys.stderr)
        return 2
    if result is not None:
        result.show(10)
    return 0
