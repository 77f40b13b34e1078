"""Tests for table sinks, versioned tables and scratch storage."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from claimrisk.errors import InputError
from claimrisk.session import SQL_DEFAULTS, configure
from claimrisk.sources import scratch, sinks, versioned
from claimrisk.sources.versioned import AppendOnlyTable, KeyedTable
from tests.made_up import EDGE_CASE_STRINGS
from tests.support import as_dict, assert_same_rows, get_executed_plan, settings

ID_VALUE_SCHEMA = "id bigint, value bigint"


def _make_failing_df(spark):
    return spark.range(0, 8, numPartitions=2).selectExpr(
        "id", "if(id = 7, raise_error('stopped'), id) AS value"
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic control characters and null representations.
    specials = [
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "#",
        "\\N",
        '""',
        '\\"',
        "null",
        "\x00",
        "﻿",
    ]
    rows = [
        (text, text, index, 0.1 + 0.2 * index, dt.date(1500 + index, 2, 28))
        for index, text in enumerate([*EDGE_CASE_STRINGS, *specials])
    ]
    rows.append((None, "only text", None, None, None))
    rows.append(("only text", None, -1, 1e-300, None))
    df = spark.createDataFrame(rows, "a string, b string, n int, x double, d date")
    stored_df = sinks.write_csv(df.select("a", "n", "x", "d", "b"), f"{tmp_path}/csv")
    assert Counter(stored_df.select(df.columns).collect()) == Counter(rows)


def test_overwrite_replaces_table_and_keeps_backup(spark, tmp_path):
    first_df = sinks.write_table(spark.range(3), f"{tmp_path}/t")
    second_df = sinks.write_table(first_df.selectExpr("id + 10 AS id"), f"{tmp_path}/t")
    assert_same_rows(second_df, spark.range(10, 13))
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), spark.range(3))


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    sinks.write_csv(spark.range(3), f"{tmp_path}/t")
    with pytest.raises(PySparkException, match="stopped"):
        sinks.write_csv(_make_failing_df(spark), f"{tmp_path}/t")
    assert_same_rows(sinks.read_csv(spark, f"{tmp_path}/t"), spark.range(3))


def test_unrelated_paths_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="not the output of an earlier run"):
            sinks.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_keyed_table_matches_reference_dict_across_replays_and_snapshots(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], changes_kept=(3, 3)
    )
    rng, expected = random.Random(1), {}
    assert table.read().count() == 0
    for version in range(8):
        previous = dict(expected)
        *upserted_ids, deleted_id = rng.sample(range(6), 3)
        expected |= dict.fromkeys(upserted_ids, version)
        expected.pop(deleted_id, None)
        upserts = spark.range(6).filter(f"id IN {tuple(upserted_ids)}")
        upserts = upserts.selectExpr("id", f"{version} AS value")
        assert table.next_version() == version
        for _ in range(2 if version in (0, 3, 4) else 1):
            table.commit(
                version,
                upserts.coalesce(1),
                spark.range(deleted_id, deleted_id + 1, 1, 1),
            )
        assert as_dict(table.read(), "id", "value") == expected
        assert as_dict(table.read(before=version), "id", "value") == previous
    assert {path.name for path in tmp_path.iterdir()} == {
        f"generation={n}" for n in (0, 3, 6)
    }
    subset = as_dict(table.read(keys=spark.range(3)), "id", "value")
    assert subset == {key: value for key, value in expected.items() if key < 3}


def test_uncommitted_writes_are_not_read(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "id AS value")
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", ID_VALUE_SCHEMA, ["id"])
    log = AppendOnlyTable(spark, f"{tmp_path}/log", ID_VALUE_SCHEMA)
    writers = {"keyed/generation=0/version=1": keyed.commit, "log/batch=1": log.append}
    for (folder, write), table in zip(writers.items(), (keyed, log)):
        write(0, df)
        # Simulate a job that crashes while committing its output files.
        write(1, spark.range(5, 6).selectExpr("id", "-1 AS value"))
        (tmp_path / folder / sinks.SUCCESS_MARKER).unlink()
        assert_same_rows(table.read(), df)
        write(1, spark.range(2, 3).selectExpr("id", "id AS value"))
        assert as_dict(table.read(), "id", "value") == {0: 0, 1: 1, 2: 2}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path for path in df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(InputError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={"spark.master": master}))


def test_cleanup_removes_only_short_lived_tables(spark):
    retained_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.short_lived_tables(spark) as store:
        (file,) = store(spark.range(0, 3, 1, 1)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists()
    assert not path.exists() and retained_df.count() == 3


def test_session_config_overrides_defaults(spark):
    with settings(spark, {"spark.sql.codegen.maxFields": 77}):
        assert configure(spark).conf.get("spark.sql.codegen.maxFields") == "77"


def test_read_recovers_swap_interrupted_between_renames(spark, tmp_path):
    sinks.write_csv(spark.range(3), f"{tmp_path}/t")
    sinks.write_csv(spark.range(5), f"{tmp_path}/t")
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    (tmp_path / "t").rename(tmp_path / f"_incoming-{backup_dir.name}")
    assert_same_rows(sinks.read_csv(spark, f"{tmp_path}/t"), spark.range(5))


def test_key_lookup_prunes_files_of_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], bucket_bytes=20_000
    )
    table.commit(0, spark.range(100_000).selectExpr("id", "id AS value"))
    table.commit(1, spark.range(1).selectExpr("id", "-1 AS value"))
    table.commit(2, spark.range(1, 2).selectExpr("id", "-2 AS value").coalesce(1))
    subset_df = table.read(keys=spark.range(3).selectExpr("int(id) AS id"))
    assert as_dict(subset_df, "id", "value") == {0: -1, 1: -2, 2: 2}
    assert len(subset_df.inputFiles()) <= 4 and len(table.read().inputFiles()) > 30
    assert table.read().count() == 100_000


def test_warns_when_session_config_would_hide_skew(spark):
    conf = {**SQL_DEFAULTS, "spark.sql.shuffle.partitions": "4000"}
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        configure(SimpleNamespace(conf=conf))


def test_stage_is_recomputed_only_if_incomplete_or_input_changed(spark, tmp_path):
    source = f"{tmp_path}/source"
    stage = tmp_path / "stage"
    runs = []

    def double_ids():
        runs.append(1)
        return spark.read.parquet(source).selectExpr("2 * id AS id")

    def run_stage() -> tuple[list[int], int]:
        df = sinks.load_or_compute_table(spark, str(stage), [source], double_ids)
        return sorted(row.id for row in df.collect()), len(runs)

    sinks.write_table(spark.range(2), source)
    assert [run_stage(), run_stage()] == [([0, 2], 1)] * 2
    (stage / sinks.MANIFEST).unlink()
    assert run_stage() == ([0, 2], 2)
    sinks.write_table(spark.range(3), source)
    assert [run_stage(), run_stage()] == [([0, 2, 4], 3)] * 2


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "ShuffledHashJoin"), (2**20, "BroadcastHashJoin")]
)
def test_merge_on_read_uses_hash_join_without_sort(
    spark, tmp_path, monkeypatch, limit, join
):
    monkeypatch.setattr(versioned, "_BROADCAST_KEY_BYTES", limit)
    table = KeyedTable(spark, f"{tmp_path}/t", ID_VALUE_SCHEMA, ["id"])
    table.commit(0, spark.range(3).selectExpr("id", "0L AS value"))
    table.commit(1, spark.range(2, 4).selectExpr("id", "1L AS value"))
    cases = ((None, {0: 0, 1: 0, 2: 1, 3: 1}), (spark.range(1, 3), {1: 0, 2: 1}))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for keys, expected in cases:
            plan = get_executed_plan(df := table.read(keys=keys))
            assert join in plan and "Sort" not in plan
            assert as_dict(df, "id", "value") == expected
