"""Detect benchmark contamination using size-partitioned MinHash containment search.

Jaccard similarity is unsuitable because an item is a tiny part of a long document. Instead, an
item's sketch (its k lowest shingle hashes) is looked up in the document's hashes (Koslicki and
Zabeti 2019). Items are partitioned by size, and each partition's upper bound determines k (Zhu et
al. 2016): the allowed number of missing shingles plus one. This guarantees no false negatives. The
guarantee holds for any k shingles, so those shared with other items, such as a question template,
are ranked last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.llm.corpus import let, packed, text_key, unpacked, text_or_empty
from claimrisk.llm.feistel import integer_divide
from claimrisk.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from claimrisk.sources.scratch import materialize

_MIN_HASH = -(2**63)

# Unicode blocks of scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPTS = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}]"
)

# Maps shingle length to each partition's (minimum required shingles, maximum sketch hash).
_HashBounds = dict[int, list[tuple[int, int]]]


def _words() -> Column:
    spaced_text = F.regexp_replace(F.lower(text_or_empty()), _UNSPACED_SCRIPTS, " $0 ")
    return F.array_remove(F.split(spaced_text, r"[^\p{L}\p{M}\p{N}]"), "")


def _shingles(
    words: Column, length: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to every n-gram of ``length`` words, including duplicates."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: func(F.slice(words, i + 1, length)))


def _shingle_set(words: Column, lengths: Iterable[Column | int]) -> Column:
    shingles = (
        _shingles(words, length, lambda ngram: F.array_join(ngram, " "))
        for length in lengths
    )
    return F.array_distinct(F.concat(*shingles))


@dataclass(frozen=True)
class ContainmentRule:
    """Matching rule: a document must have at least ``percent``% of an item's distinct shingles.

    A shingle is an n-gram of ``words`` words, or the whole item if it is shorter. Case and
    punctuation are ignored, and each character counts as a word in scripts without spaces. Items
    with no words never match. Tables larger than ``broadcast_bytes`` use a shuffle join.
    """

    percent: int = 75
    words: int = 5
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise InputError("percent must be from 1 to 100 and words at least 1")

    def may_lack(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles a matching document may be missing."""
        return integer_divide(size.cast("bigint") * (100 - self.percent), 100).cast(
            "int"
        )

    def side(self, df: DataFrame, purpose: str) -> DataFrame:
        return broadcast_if_small(materialize(df, purpose), self.broadcast_bytes)


def _sketch_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute the shingles, shingle length, size partition and sketch per distinct item text."""

    def build_shingles(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(rule.words))
        return F.struct(
            length.alias("length"),
            _shingle_set(words, [length]).alias("wanted"),
            F.array_distinct(_shingles(words, length, F.xxhash64)).alias("hashes"),
        )

    texts = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    shingles = F.inline(F.transform(F.array(_words()), build_shingles))
    items = texts.select(text_key().alias("item"), "item_id", shingles)
    hashes = items.select("item", F.explode("hashes").alias("hash"))
    ranked_hashes = (
        lookup_join(
            hashes, hashes.groupBy("hash").agg(F.count("*").alias("holders")), "hash"
        )
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias("ranked"))
    )
    size = F.size("wanted")
    upper_bound = F.pow(2, F.ceil(F.log2(size)))
    sketch = F.filter(
        F.slice("ranked", 1, rule.may_lack(upper_bound) + 1),
        lambda shingle, i: (i <= rule.may_lack(size)) | (shingle["holders"] == 1),
    )["hash"]
    return items.join(ranked_hashes, "item").select(
        *("item", "item_id", "wanted", "length"),
        upper_bound.alias("partition"),
        sketch.alias("sketch"),
        (size - rule.may_lack(size)).alias("fewest_shingles"),
        (F.size(sketch) - rule.may_lack(size)).alias("fewest_hits"),
    )


def _compute_hash_bounds(items: DataFrame, rule: ContainmentRule) -> _HashBounds:
    # Safe to collect: at most 32 power-of-two partitions, plus one per shorter shingle length.
    partitions = items.groupBy("length", "partition").agg(
        F.min("fewest_shingles"), F.max(F.array_max("sketch"))
    )
    hash_bounds = defaultdict(list)
    for length, _, min_shingles, max_hash in sorted(partitions.collect()):
        hash_bounds[length].append((min_shingles, max_hash))
    return hash_bounds or {rule.words: []}


def _document_sketch(hash_bounds: _HashBounds) -> Column:
    """Return a document's hashes up to the largest bound among partitions it is long enough for."""

    def filter_hashes(words: Column, length: int) -> Column:
        hashes = _shingles(words, length, F.xxhash64)
        threshold = F.lit(_MIN_HASH)
        for min_shingles, max_hash in hash_bounds[length]:
            threshold = F.greatest(
                threshold, F.when(F.size(words) - length + 1 >= min_shingles, max_hash)
            )
        return let(
            threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    sketch = let(
        _words(),
        lambda words: F.concat(
            *(filter_hashes(words, length) for length in hash_bounds)
        ),
    )
    return F.array_distinct(sketch)


def _candidates(
    docs: DataFrame, items: DataFrame, hash_bounds: _HashBounds, rule: ContainmentRule
) -> DataFrame:
    """Return candidate (text ``key``, ``item``) pairs that share enough sketch hashes."""
    postings = items.select("item", "fewest_hits", F.explode("sketch").alias("hash"))
    sketches = docs.select(
        text_key().alias("key"), _document_sketch(hash_bounds).alias("sketch")
    )
    # explode_outer avoids the inferred size filter, which would compute the sketch a second time.
    doc_hashes = sketches.select("key", F.explode_outer("sketch").alias("hash"))
    hits = doc_hashes.join(rule.side(postings, "item-postings"), "hash").distinct()
    hit_counts = hits.groupBy("key", "item", "fewest_hits").count()
    return hit_counts.filter("count >= fewest_hits").select("key", "item")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``key``, ``item_id`` and exact ``containment`` for each distinct text-item match."""
    items = materialize(_sketch_items(benchmark, rule), "benchmark-items")
    hash_bounds = _compute_hash_bounds(items, rule)
    candidates = materialize(
        _candidates(docs, items, hash_bounds, rule), "containment-candidates"
    )
    candidate_docs = (
        docs.select(text_key().alias("key"), "text")
        .join(
            rule.side(candidates.select("key").distinct(), "suspects"),
            "key",
            "left_semi",
        )
        .dropDuplicates(["key"])
        .select(
            "key",
            let(_words(), lambda words: _shingle_set(words, hash_bounds)).alias(
                "present"
            ),
        )
    )
    item_shingles = broadcast_if_small(
        items.select("item", "item_id", "wanted"), rule.broadcast_bytes
    )
    overlaps = candidate_docs.join(
        candidates.join(item_shingles, "item"), "key"
    ).select(
        "key",
        "item_id",
        F.size("wanted").alias("size"),
        F.size(F.array_intersect("present", "wanted")).alias("found"),
    )
    return overlaps.filter(
        F.col("size") - F.col("found") <= rule.may_lack(F.col("size"))
    ).select("key", "item_id", (F.col("found") / F.col("size")).alias("containment"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Flag documents ``contaminated`` by an item of ``benchmark`` (``item_id``, ``text``).

    ``n_items`` counts the distinct item texts in a document. ``item_id`` and ``containment``
    describe the best match, with ties broken by lowest id; clean documents get null and 0. Items
    are deduplicated by text, keeping the lowest id. Null and empty texts are never flagged, and an
    empty benchmark flags no documents.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("lack"), "item_id"))
    matches = (
        _find_matches(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return unpacked(
        packed(docs, key=text_key()).join(
            rule.side(matches, "contaminated"), "key", "left"
        ),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        containment=F.coalesce(-F.col("best.lack"), F.lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    matched_keys = rule.side(
        _find_matches(docs, benchmark, rule).select("key").distinct(), "contaminated"
    )
    return unpacked(packed(docs, key=text_key()).join(matched_keys, "key", "left_anti"))
