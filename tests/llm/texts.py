"""Builders for test corpora. All texts are synthetic, and unusual ones are deliberate edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "serial",
        "rank",
        "position",
        "shard",
        "size",
        "node",
        "spans",
        "count",
    ),
    *(
        "label",
        "place",
        "score",
        "tree",
        "n_items",
        "words",
        "start",
        "a.b",
        "odd name",
    ),
)


def prose(seed: int, num_words: int, syllables: str = "ba ko ri mu te sa li no") -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate texts, ids and rows."""
    return [
        (1, None, "xx", "a"),
        (2, "", "xx", "a"),
        (3, " \t\r\n", None, None),
        (4, "123 ?!", "xx", "b"),
        (5, "\n".join(prose(line, 30) for line in range(1500)), "xx", "a"),
        (6, "Ünï \U0001f600 ＡＢ İß é\x00 nul space ΟΔΟΣ", None, "Ä"),
        (7, prose(-7, 40), "xx", "b"),
        (7, prose(-7, 40), "xx", "b"),
        (8, prose(-7, 40), "xx", None),
        (9, prose(9001, 30), "xx", "a"),
        (9, prose(9002, 30), "xx", "a"),
        (None, prose(9003, 30), "xx", "b"),
        (None, None, None, None),
        (-(2**63), "lowest id", "xx", "a"),
    ]


def as_arrow(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang, source])`` tuples."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def corpus(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    table = as_arrow(rows)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(2)


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_xxhash64(*values: str | bytes | int | None) -> int:
    """Reproduce Spark's ``xxhash64``. Integers are hashed as 64-bit; pass narrower types as bytes."""
    digest = 42
    for value in (value for value in values if value is not None):
        value = (
            value.to_bytes(8, "little", signed=True)
            if isinstance(value, int)
            else value
        )
        digest = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, digest
        )
    return digest - 2**64 * (digest >= 2**63)


def reference_cycle_walk(value: int, size: int, key: bytes | int) -> int:
    """Permute a single index using a Feistel network with cycle walking."""
    width = math.ceil(math.sqrt(size))
    for round_number in range(1, 7):
        left, right = divmod(value, -(-size // width))
        round_hash = reference_xxhash64(key, round_number.to_bytes(4, "little"), right)
        value = width * right + (left + round_hash) % width
    return value if value < size else reference_cycle_walk(value, size, key)
