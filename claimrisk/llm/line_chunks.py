"""Deduplicate runs of lines across the corpus.

The first pass removes duplicate content-defined chunks. It misses short passages and the edges of
long ones, which share their chunks with the surrounding lines. A second pass therefore compares
whatever no removed chunk covers, using two-line windows and long single lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.llm.corpus import WORD, document_key, let, packed, unpacked
from claimrisk.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from claimrisk.sources.scratch import materialize

# Longer lines are deduplicated individually. Shorter ones may be headings or stock phrases.
SHORT_LINE_WORDS = 50


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A rolling hash covers the hashes of the last ``window`` lines. A chunk ends where that hash is a
    strict local minimum within ``reach`` lines on either side. Boundaries depend only on nearby
    lines, so a passage is chunked the same way wherever it occurs. Chunks have more than ``reach``
    lines, 2 x ``reach`` + 1 on average.
    """

    window: int = 2
    reach: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.reach < 1:
            raise InputError("window must be from 1 to 64 and reach at least 1")

    def _rolling_hashes(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial hash (Cohen 1997) of the window ending at each line."""

        def hash_window(value: Column, i: Column) -> Column:
            for lag in range(1, self.window):
                lagged = F.coalesce(F.get(hashes, i - lag), F.lit(0))
                rotated = F.shiftleft(lagged, lag).bitwiseOR(
                    F.shiftrightunsigned(lagged, 64 - lag)
                )
                value = value.bitwiseXOR(rotated)
            return value

        return F.transform(hashes, hash_window)

    def _ends(self, hashes: Column) -> Column:
        def find_boundary(value: Column, i: Column) -> Column:
            before = F.slice(hashes, i + 1 - self.reach, self.reach)
            after = F.slice(hashes, i + 2, self.reach)
            in_bounds = i.between(self.reach, F.size(hashes) - self.reach - 2)
            return F.when(
                in_bounds, F.when(value < F.array_min(F.concat(before, after)), i + 1)
            )

        return F.concat(
            F.array_compact(F.transform(hashes, find_boundary)), F.array(F.size(hashes))
        )

    def spans(self, lines: Column) -> Column:
        """Split an array of lines into chunks, each given as ``start`` and exclusive ``end``."""

        def to_spans(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: _span(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
            )

        hashes = let(
            F.transform(lines, lambda line: F.xxhash64(line)), self._rolling_hashes
        )
        return let(let(hashes, self._ends), to_spans)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"] + 1, span["end"] - span["start"])


def _chunk_hash(lines: Column) -> Column:
    return F.xxhash64(lines)


def _pack_span(start: Column, end: Column, is_chunk: bool) -> Column:
    """Pack a span into one bigint, since every candidate has to be joined back to its text."""
    return (
        F.shiftleft(start.cast("bigint"), 32) + 2 * end.cast("bigint") + int(is_chunk)
    )


def _unpack_span(piece: Column) -> Column:
    return _span(
        F.shiftright(piece, 32).cast("int"), F.shiftright(piece % 2**32, 1).cast("int")
    )


def _extract_segments(
    lines: Column, chunking: ChunkingConfig, short_line_words: int
) -> Column:
    """Return packed spans for the multi-line chunks, two-line windows and long single lines.

    Only non-blank lines are counted and chunked, but a segment includes blank lines between them.
    """

    def is_long(line_no: Column) -> Column:
        has_min_bytes = F.octet_length(lines[line_no]) > 2 * short_line_words
        return has_min_bytes & (
            F.regexp_count(lines[line_no], F.lit(WORD)) > short_line_words
        )

    def build_segments(non_blank: Column) -> Column:
        def pack_chunk(span: Column) -> Column:
            first, last = span["start"], span["end"] - 1
            return F.when(
                first < last, _pack_span(non_blank[first], non_blank[last] + 1, True)
            )

        def pack_window(line_no: Column, i: Column) -> Column:
            return F.when(i > 0, _pack_span(non_blank[i - 1], line_no + 1, False))

        chunks = F.transform(
            chunking.spans(F.transform(non_blank, lambda i: lines[i])), pack_chunk
        )
        long_lines = F.transform(
            F.filter(non_blank, is_long), lambda i: _pack_span(i, i + 1, False)
        )
        return F.array_compact(
            F.concat(chunks, F.transform(non_blank, pack_window), long_lines)
        )

    line_numbers = F.transform(lines, lambda line, i: F.when(line.rlike(WORD), i))
    return let(F.array_compact(line_numbers), build_segments)


def _find_duplicate_candidates(
    docs: DataFrame, chunking: ChunkingConfig, short_line_words: int
) -> DataFrame:
    """Return the ``key`` and ``piece`` of each segment whose hash occurs more than once."""

    def hash_segments(lines: Column) -> Column:
        return F.transform(
            _extract_segments(lines, chunking, short_line_words),
            lambda piece: F.struct(
                piece.alias("piece"),
                _chunk_hash(_slice_lines(lines, _unpack_span(piece))).alias("hash"),
            ),
        )

    keyed_docs = docs.select(document_key().alias("key"), "text")
    segments = keyed_docs.select(
        "key", F.inline(let(_split_lines("text"), hash_segments))
    )
    segments = materialize(segments, "line-chunks")
    duplicate_hashes = (
        segments.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return lookup_join(segments, duplicate_hashes, "hash").select("key", "piece")


def _canonical_span(lines: Column, span: Column) -> Column:
    """Return the preceding window if its content is identical, otherwise ``span``.

    Three identical lines form two identical windows. If the first is kept, the second must be kept
    too, since they share a line.
    """
    start = F.greatest(2 * span["start"] + 1 - span["end"], F.lit(0))
    prev_span = _span(start, span["start"] + 1)
    previous, current = (
        _slice_lines(lines, s).cast("array<binary>") for s in (prev_span, span)
    )
    return F.when(previous == current, prev_span).otherwise(span)


def _materialize_segments(candidate_docs: DataFrame) -> DataFrame:
    """Materialize one row per segment in ``pieces``, with its content sliced from ``text``."""

    def resolve_segment(lines: Column, piece: Column) -> Column:
        span = _unpack_span(piece)
        return F.struct(
            (piece % 2 == 1).alias("is_chunk"),
            span.alias("span"),
            _canonical_span(lines, span).alias("place"),
            F.array_join(_slice_lines(lines, span), "\n").alias("chunk"),
        )

    segments = let(
        _split_lines("text"),
        lambda lines: F.transform(
            "pieces", lambda piece: resolve_segment(lines, piece)
        ),
    )
    return materialize(
        candidate_docs.select("key", F.inline(segments)), "suspect-chunks"
    )


def _find_duplicate_spans(segments: DataFrame) -> DataFrame:
    """Return each document's merged ``spans`` of segments byte-identical to an earlier one."""
    first_occurrences = segments.groupBy(F.col("chunk").cast("binary")).agg(
        F.min(F.struct("key", "place")).alias("first")
    )
    occurrences = segments.select("key", "place", "span")
    duplicates = occurrences.join(
        first_occurrences.select("first.*"), ["key", "place"], "left_anti"
    )
    return duplicates.groupBy("key").agg(
        _merge_spans(F.collect_set("span")).alias("spans")
    )


def _count_lines(spans: Column | str) -> Column:
    line_count = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(line_count, F.lit(0))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` and return them in sorted order."""

    def to_runs(covered: Column) -> Column:
        def find_edges(step: int) -> Column:
            return F.filter(
                covered,
                lambda line_no, i: ~F.get(covered, i + step).eqNullSafe(line_no + step),
            )

        return F.zip_with(
            find_edges(-1), find_edges(1), lambda first, last: _span(first, last + 1)
        )

    line_numbers = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return let(F.sort_array(F.array_distinct(line_numbers)), to_runs)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by the sorted ``spans`` and join the rest with newlines."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.size(lines)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: _slice_lines(lines, _span(start, end))
    )
    return F.array_join(F.flatten(gaps), "\n")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    short_line_words: int = SHORT_LINE_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Rewrite ``text`` to keep only the first occurrence of each repeated run of lines.

    A run is two or more non-blank lines and the blank lines between them, or one line of more than
    ``short_line_words`` words. Occurrences are ordered by ``doc_id`` (nulls first), text digest and
    line. Hashes only identify candidates: a run is removed if it is byte-identical to one that ends
    before it, in the same document or another. Adds ``lines_removed``, ``lines_in_chunks`` (those
    removed as whole chunks) and ``chunks_removed`` (the number of contiguous removed spans).

    Isolated short lines and blank lines outside a run are kept. Null and empty texts are unchanged,
    and a text with every line removed becomes empty. Rows with the same id and text count as one
    document and get the same result. Span tables over ``broadcast_bytes`` use a shuffle join.
    """
    keyed_docs = packed(docs, key=document_key())

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, broadcast_bytes)

    candidates = _find_duplicate_candidates(docs, chunking, short_line_words).groupBy(
        "key"
    )
    candidates = materialize(
        candidates.agg(F.collect_set("piece").alias("pieces")), "suspects"
    )
    segments = _materialize_segments(
        keyed_docs.select("key", "row.text").join(maybe_broadcast(candidates), "key")
    )
    chunk_spans = materialize(
        _find_duplicate_spans(segments.filter("is_chunk")).toDF("key", "chunks"),
        "chunks",
    )
    is_covered = (
        "exists(chunks, run -> run.start <= span.start AND span.end <= run.end)"
    )
    non_chunks = segments.filter("NOT is_chunk").join(
        maybe_broadcast(chunk_spans), "key", "left"
    )
    residual_spans = _find_duplicate_spans(
        non_chunks.filter(f"{is_covered} IS NOT TRUE")
    )
    text, spans = F.col("row.text"), F.col("spans")
    removed_spans = chunk_spans.join(residual_spans, "key", "full").select(
        "key",
        _merge_spans(F.flatten(F.array_compact(F.array("chunks", spans)))).alias(
            "spans"
        ),
        _count_lines("chunks").alias("in_chunks"),
    )
    removed_spans = maybe_broadcast(materialize(removed_spans, "removed-spans"))
    deduplicated_text = let(
        _split_lines(text), lambda lines: _remove_spans(lines, spans)
    )
    return unpacked(
        keyed_docs.join(removed_spans, "key", "left"),
        text=F.when(spans.isNull(), text).otherwise(deduplicated_text),
        chunks_removed=F.coalesce(F.array_size(spans), F.lit(0)),
        lines_removed=_count_lines(spans),
        lines_in_chunks=F.coalesce("in_chunks", F.lit(0)),
    )
