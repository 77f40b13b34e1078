"""Train independent trees in parallel on a bounded sample, without collecting it to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.vectors import from_matrix, to_matrix
from claimrisk.models.base import TrainingSet
from claimrisk.models.nodes import TreeEnsemble


class TrainingSample(NamedTuple):
    """In-memory training rows. ``stands_for`` holds the sampling weights of labels 0 and 1."""

    vectors: np.ndarray
    labels: np.ndarray
    stands_for: tuple[float, float] = (1.0, 1.0)

    def part(self, selection: np.ndarray) -> TrainingSample:
        return self._replace(
            vectors=self.vectors[selection], labels=self.labels[selection]
        )


def build_tree_table(
    sample: TrainingSet,
    num_parts: int,
    train_fn: Callable[[TrainingSample, range], Iterable[TreeEnsemble]],
    encode_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Run ``train_fn`` over ``num_parts`` independent work units and return the serialized trees.

    Every task receives the full sample as compressed blocks, with vectors encoded by ``encode_fn``,
    and sorts it by provider.
    """
    num_tasks = min(num_parts, sample.spark.sparkContext.defaultParallelism)
    sampling_weights = sample.stands_for

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in filter(len, batches):
            vectors = from_matrix(encode_fn(to_matrix(batch["features"])))
            block = pa.record_batch([*batch.columns[:2], vectors], batch.schema.names)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
                stream.write(block)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    def read_task_input(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[TrainingSample, range] | None:
        if not (batches := list(batches)):
            return None
        blocks = (block.as_buffer() for batch in batches for block in batch["block"])
        rows = pa.concat_tables(
            pa.ipc.open_stream(block).read_all() for block in blocks
        )
        rows = rows.sort_by("provider")
        task_id = batches[0]["task"][0].as_py()
        local_sample = TrainingSample(
            to_matrix(rows["features"]), rows["label"].to_numpy(), sampling_weights
        )
        return local_sample, range(
            task_id * num_parts // num_tasks, (task_id + 1) * num_parts // num_tasks
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if task_input := read_task_input(batches):
            for tree_idx, tree in enumerate(train_fn(*task_input)):
                row = {
                    "part": task_input[1].start,
                    "place": tree_idx,
                    "tree": tree.packed(),
                }
                yield pa.RecordBatch.from_pylist([row])

    labelled = sample.rows.select("provider", "label", "features")
    blocks = labelled.mapInArrow(serialize_batches, "block binary")
    replicated = blocks.selectExpr(
        "block", f"explode(sequence(0, {num_tasks - 1})) AS task"
    )
    partitioned = replicated.repartitionById(num_tasks, "task")
    return partitioned.mapInArrow(
        train_partition, "part bigint, place bigint, tree binary"
    )


def packed_trees(table: DataFrame) -> list[bytes]:
    """Collect the serialized trees from a ``build_tree_table`` result, ordered by work unit."""
    return [
        bytes(tree)
        for *_, tree in sorted(table.select("part", "place", "tree").collect())
    ]


def train_distributed_ensemble(
    sample: TrainingSet,
    num_parts: int,
    train_fn: Callable[[TrainingSample, range], Iterable[TreeEnsemble]],
) -> TreeEnsemble:
    """Train trees with ``build_tree_table`` and merge them into one ensemble on the driver."""
    return TreeEnsemble.joined(
        map(
            TreeEnsemble.unpacked,
            packed_trees(build_tree_table(sample, num_parts, train_fn)),
        )
    )
