"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots go to each source, and a source's draws are mapped to its blocks by a pseudorandom
permutation that changes with each epoch (pass over the source). Planning uses only document sizes;
texts are joined in at the end.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED, random_long
from claimrisk.llm.corpus import (
    SPACE,
    WORD,
    let,
    row_key,
    unpacked,
    text_or_empty,
    join_rows,
)
from claimrisk.llm.feistel import permute_index, integer_divide
from claimrisk.operators.ranking import with_running_totals
from claimrisk.session import get_shuffle_partitions
from claimrisk.sources.scratch import materialize

Source = str | None

# Weights, targets and shard counts are held on the driver, one entry per source.
MAX_SOURCES = 100_000

_SLOTS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus's words, at most ``epochs`` per source."""

    volume: float = 1.5
    epochs: int = 2
    block_words: int = 1024
    shards: int = 16
    seed: int = DEFAULT_SEED
    max_sources: int = MAX_SOURCES

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.epochs, self.block_words, self.shards) < 1:
            raise InputError(
                "volume must not be negative; the other settings must be at least 1"
            )

    def blocks(self, target_words: int, source_size: int) -> int:
        """Return the number of blocks to sample from a source to reach ``target_words``."""
        full_epochs, remainder = divmod(target_words, source_size or 1)
        return full_epochs * -(-source_size // self.block_words) - (
            -remainder // self.block_words
        )


def _collect_source_totals(totals: DataFrame, max_sources: int) -> dict[Source, int]:
    """Collect (source, total) rows into a dict, in code point order with null last."""
    rows = totals.limit(max_sources + 1).collect()
    if len(rows) > max_sources:
        raise InputError(
            f"there are over {max_sources} sources; group them or raise max_sources"
        )
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def list_sources(docs: DataFrame, max_sources: int = MAX_SOURCES) -> list[Source]:
    """Return the distinct values of ``source``, in code point order with null last."""
    return list(_collect_source_totals(docs.groupBy("source").count(), max_sources))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], config: MixConfig
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise InputError("weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source)]
    budget, weight = config.volume * sum(sizes.values()), sum(
        map(weights.get, weighted_sources)
    )
    # Process sources in the order they would reach their cap, so one pass is enough.
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / max(weight, weights[source])
        targets[source] = float(min(share, config.epochs * sizes[source]))
        budget, weight = budget - targets[source], weight - weights[source]
    return targets


def allocate_shard_blocks(
    quotas: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Return block counts per shard (rows) and source (columns).

    Shard sizes differ by at most one block. Each shard is a multinomial sample proportional to the
    remaining quotas. Draws that exceed a source's quota are resampled, so every quota is met
    exactly.
    """
    rng = np.random.default_rng(seed)
    remaining = np.array(quotas, dtype=np.int64)
    counts = np.zeros((num_shards, len(remaining)), dtype=np.int64)
    for shard, row in enumerate(counts):
        num_slots = -(-remaining.sum() // (num_shards - shard))
        while free_slots := num_slots - row.sum():
            sampled = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            row += sampled
            remaining -= sampled
    return counts


def _build_slots(spark: SparkSession, counts: np.ndarray, seed: int) -> DataFrame:
    """Build one row per ``shard`` and ``slot``, with source ``number`` and per-source ``draw``."""
    shard, source_index = nonzero = np.nonzero(counts)
    runs = {
        "shard": shard.astype(np.int32),
        "number": source_index.astype(np.int32),
        "length": counts[nonzero],
        "slots": counts.sum(axis=1)[shard],
        "first_slot": (counts.cumsum(axis=1) - counts)[nonzero],
        "first_draw": (counts.cumsum(axis=0) - counts)[nonzero],
    }
    # Runs can be arbitrarily long, so split and repartition them before exploding to avoid skew.
    last_step = f"least(part + {_SLOTS_PER_ROW}, length) - 1"
    steps = (
        spark.createDataFrame(pa.table(runs))
        .selectExpr("*", f"explode(sequence(0, length - 1, {_SLOTS_PER_ROW})) AS part")
        .repartition(get_shuffle_partitions(spark), "shard", "number", "part")
        .selectExpr("*", f"explode(sequence(part, {last_step})) AS step")
    )
    permutation_key = random_long(seed, "slots", "shard")
    slot = permute_index(F.expr("first_slot + step"), F.col("slots"), permutation_key)
    return steps.select(
        "shard", slot.alias("slot"), "number", F.expr("first_draw + step AS draw")
    )


def _assign_blocks(
    slots: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each slot's ``epoch``, ``block`` and its source's remaining word budget (``wanted``)."""
    source_size = F.col("source_size")
    block_size = config.block_words
    full_blocks = integer_divide(source_size, block_size)
    total_blocks = integer_divide(source_size + block_size - 1, block_size)
    epoch = integer_divide(F.col("draw"), total_blocks)
    position = F.col("draw") % total_blocks
    permutation_key = random_long(config.seed, "blocks", "source", epoch)
    # A source's trailing partial block is sampled last in each epoch to keep word counts exact.
    block = F.when(
        position < full_blocks, permute_index(position, full_blocks, permutation_key)
    ).otherwise(position)
    return slots.join(sources, "number").select(
        "shard",
        "slot",
        "number",
        epoch.cast("int").alias("epoch"),
        block.alias("block"),
        (F.col("words") - epoch * source_size - position * block_size).alias("wanted"),
    )


def _pack_documents(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return a row per document and ``block`` it overlaps, with its ``offset`` from block start."""
    order_by = [random_long(config.seed, "packing", "key"), "key", "serial"]
    non_empty = sized_docs.filter("size > 0").select("number", "key", "serial", "size")
    doc_offsets = with_running_totals(
        non_empty, ["number"], order_by, {"end": F.col("size")}
    )
    start = F.col("end") - F.col("size")
    block_size = config.block_words
    blocks = F.sequence(
        integer_divide(start, block_size), integer_divide(F.col("end") - 1, block_size)
    )
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        *non_empty.columns,
        "block",
        (start - F.col("block") * block_size).alias("offset"),
    )


def _words_with_whitespace() -> Column:
    """Split the packed row's text into words, each with its trailing whitespace."""
    return F.regexp_extract_all("row.text", F.lit(f"{WORD}{SPACE}*"), 0)


def _extract_passage(words: Column, piece: Column) -> Column:
    return F.array_join(F.slice(words, piece["first"] + 1, piece["words"]), "")


@dataclass(frozen=True)
class Mix:
    """A planned mix that can be read as usage statistics, blocks or documents.

    ``pieces`` has one row per document slice in a block: the block's ``shard``, ``slot`` and
    ``epoch``, and the slice's ``first`` word in the document and its length in ``words``.
    """

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return words ``taken`` per input row, with its id, size and source's size and target."""
        words_taken = self.pieces.groupBy("serial").agg(F.sum("words").alias("taken"))
        return self.sized.join(words_taken, "serial", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return ``source`` and ``passages`` (``doc_id``, ``text``) per ``shard`` and ``slot``."""
        piece = F.struct("shard", "slot", "offset", "first", "words")
        doc_pieces = self.pieces.groupBy("key", "serial").agg(
            F.collect_list(piece).alias("pieces")
        )

        def attach_text(words: Column) -> Column:
            return F.transform(
                "pieces", lambda p: p.withField("text", _extract_passage(words, p))
            )

        passages = join_rows(doc_pieces, self.docs).select(
            "row.doc_id",
            "row.source",
            F.inline(let(_words_with_whitespace(), attach_text)),
        )
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return passages.groupBy("shard", "slot", "source").agg(
            F.transform(sorted_passages, lambda p: p.dropFields("offset")).alias(
                "passages"
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix as documents, with each input row once per epoch that samples from it.

        Fully sampled texts are unchanged. Other texts keep only the passages in sampled blocks.
        """
        doc_pieces = self.pieces.groupBy("key", "serial", "epoch").agg(
            (F.sum("words") == F.max("size")).alias("is_whole"),
            F.sort_array(F.collect_list(F.struct("first", "words"))).alias("pieces"),
        )
        passages = let(
            _words_with_whitespace(),
            lambda words: F.transform("pieces", lambda p: _extract_passage(words, p)),
        )
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(
            F.array_join(passages, "")
        )
        return unpacked(join_rows(doc_pieces, self.docs), text=text)


def mix_sources(
    docs: DataFrame, weights: Mapping[Source, float], config: MixConfig = MixConfig()
) -> Mix:
    """Plan a mix of ``docs`` in which each ``source`` contributes its rounded target word count.

    The last block sampled from a source is truncated at the target. Sources without a weight
    contribute nothing; use ``None`` as the key for the null source. Texts without words have size 0
    and are never sampled. Duplicate rows count separately. Input without words gives an empty mix.
    """
    sizes = docs.select(
        row_key(docs).alias("key"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
    )
    sizes = materialize(sizes, "document-sizes")
    totals = _collect_source_totals(
        sizes.groupBy("origin").sum("size"), config.max_sources
    )
    targets = compute_capped_targets(totals, weights, config)
    source_data = {
        "source": pa.array(list(totals), pa.string()),
        "number": np.arange(len(totals), dtype=np.int32),
        "source_size": pa.array(totals.values(), pa.int64()),
        "target": pa.array(targets.values(), pa.float64()),
        "words": pa.array(map(round, targets.values()), pa.int64()),
    }
    spark = docs.sparkSession
    sources = F.broadcast(spark.createDataFrame(pa.table(source_data)))
    sized_docs = sizes.join(sources, F.expr("origin <=> source"))

    quotas = [
        config.blocks(round(targets[source]), size) for source, size in totals.items()
    ]
    slots = _build_slots(
        spark, allocate_shard_blocks(quotas, config.shards, config.seed), config.seed
    )
    sampled_blocks = _assign_blocks(slots, sources, config)
    start = F.greatest(-F.col("offset"), F.lit(0))
    end = F.least(
        "size", F.least("wanted", F.lit(config.block_words)) - F.col("offset")
    )
    pieces = (
        _pack_documents(sized_docs, config)
        .join(sampled_blocks, ["number", "block"])
        .withColumns({"first": start.cast("int"), "words": (end - start).cast("int")})
    )
    return Mix(docs, sized_docs, pieces.filter("words > 0"))
