"""End-to-end pipeline tests on a synthetic corpus; "zorgle" is a placeholder for a toxic word."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    as_arrow,
    bag,
    make_edge_case_rows,
    prose,
    words_of,
)

CLEAN, TOXIC = range(100, 220), range(300, 350)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(5000, 20)
    texts = {doc_id: prose(10_000 + doc_id, 60) for doc_id in CLEAN}
    texts |= {doc_id: f"{prose(10_000 + doc_id, 60)} zorgle" for doc_id in TOXIC}
    texts |= {
        400: texts[100],
        401: f"{texts[101]} more",
        402: f"{prose(6000, 900)} {benchmark_text}",
    }
    rows = [(doc_id, text, "xx", "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    documents = as_arrow(rows + make_edge_case_rows())
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, documents["lang"])
    pq.write_table(documents, corpus_dir / "documents.parquet")
    labelled_ids = [*CLEAN[:100], *TOXIC[:40]]
    labels = pd.DataFrame(
        {"doc_id": labelled_ids, "toxic": [int(n in TOXIC) for n in labelled_ids]}
    )
    labels.to_parquet(corpus_dir / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [benchmark_text]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def index(spark, tables, output):
    return corpus_pipeline.run(spark, tables, str(output)).toArrow().sort_by("start")


def test_each_stage_processes_previous_stage_output(tables, output, index):
    stages = [pq.read_table(f"{tables}/documents.parquet")]
    stages += [pq.read_table(output / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        stage.column_names == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS]
        for stage in stages
    )
    id_counts = [Counter(stage["doc_id"].to_pylist()) for stage in stages]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [list(TOXIC), [7, 8, 400, 401], [402]]

    filtered_word_counts, mixed_word_counts = (
        [len(words_of(text.as_py())) for text in stage["text"]] for stage in stages[3:]
    )
    assert sum(mixed_word_counts) == pytest.approx(
        1.5 * sum(filtered_word_counts), abs=3
    )
    assert stages[4]["n_chars"].to_pylist() == [
        *map(len, stages[4]["text"].to_pylist())
    ]
    assert Counter(index["doc_id"].to_pylist()) == id_counts[4]
    assert list(output.glob("token_files/files/*.pfor"))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tables, output, index
):
    (output / "decontamination/_manifest.json").unlink()
    resumed_df = corpus_pipeline.run(spark, tables, str(output))
    assert resumed_df.toArrow().sort_by("start").equals(index)
    rerun_stages = {
        path.name.partition("-")[0] for path in (output / "_replaced").iterdir()
    }
    assert rerun_stages == {"decontamination", "mixing", "tokens", "token_files"}


def _lose_shuffle_output(spark) -> int:
    """Simulate executor loss by unregistering all map outputs, and return their count."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
    num_outputs = sum(
        tracker.getNumAvailableOutputs(int(shuffle_id)) for shuffle_id in shuffle_ids
    )
    tracker.removeOutputsOnExecutor("driver")
    return num_outputs


@pytest.mark.parametrize(
    "place", [1, 2, 3], ids=lambda place: corpus_pipeline.STAGES[place][0]
)
def test_stage_is_deterministic_after_shuffle_output_loss(
    spark, tables, output, index, place
):
    (previous_name, _), (name, stage) = corpus_pipeline.STAGES[place - 1 : place + 1]
    expected = bag(spark.read.parquet(f"{output}/{name}"))
    result_df = stage(spark, spark.read.parquet(f"{output}/{previous_name}"), tables)
    assert bag(result_df) == expected and _lose_shuffle_output(spark) > 0
    assert bag(result_df) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, tables, empty, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, empty, tables).isEmpty()
