"""Detect and redact personal data (PII) using rules and a trained character-level tagger.

Rule matches always take precedence. The tagger scans every character and adds spans the rules miss,
such as a phone number without a country code or an email address written with [at]. It cannot
verify checksums, so its spans must still pass validation for their kind; an order number that
fails the Luhn check is not flagged. Given labels, it also learns kinds that have no rule, such as
names and street addresses.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.llm.batches import iter_text_batches
from claimrisk.llm.corpus import text_or_empty
from claimrisk.llm.samples import count_per_class, sample_per_class
from claimrisk.llm.span_rules import KINDS, Span, is_plausible, find_rule_spans
from claimrisk.llm.tagger import PADDING, WINDOW, Tagger, encode_symbols
from claimrisk.operators.ranking import top_rows

_ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)

# A short suffix of a span is not identifying, so it is used as a negative example.
_MAX_FRAGMENT_LENGTH = 6
_WINDOWS_PER_STEP = 48
# Tags are stored in one byte, with 0 reserved for non-PII text.
_MAX_KINDS = 255

# (pattern, replacement) pairs that augment the training data with other formats of each kind.
_OBFUSCATIONS = {
    "email": ((r"@", "[at]"), (r"[\d.]*@(?:[^.]+\.(?=.*\.))?", "[at]"), (r"@", "(at)")),
    "ip": ((r"\.", "[.]"),),
    "card": ((r"(\d{4})(?=\d)", r"\1 "), (r"(\d{4})(?=\d)", r"\1-")),
    "phone": ((r"^\+\d{1,3} ", ""), (r"^\+\d{1,3} \((\d+)\) ", r"\1-")),
}
_HARD_NEGATIVE_PATTERN = re.compile(r"[0-9@+(\[][^ ]*")


def _filter_non_overlapping_spans(
    rule_spans: Sequence[Span], tagger_spans: Sequence[Span], text_length: int
) -> list[Span]:
    """Return the tagger spans that do not overlap any rule span."""
    is_covered = np.zeros(text_length, bool)
    for span in rule_spans:
        is_covered[span.start : span.end] = True
    return [
        span for span in tagger_spans if not is_covered[span.start : span.end].any()
    ]


@dataclass(frozen=True)
class SpanFinder:
    """PII detector combining rules with an optional tagger whose 1-based tags index ``kinds``."""

    tagger: Tagger | None = None
    kinds: Sequence[str] = KINDS

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        results = [find_rule_spans(text) for text in texts]
        tagger_spans = {}
        for row, tag, start, end in self.tagger.runs(texts) if self.tagger else ():
            kind = self.kinds[tag - 1]
            if kind not in KINDS or is_plausible(kind, texts[row][start:end]):
                tagger_spans.setdefault(row, []).append(
                    Span(kind, start, end, by_rule=False)
                )
        for row, spans in tagger_spans.items():
            results[row] += _filter_non_overlapping_spans(
                results[row], spans, len(texts[row])
            )
            results[row].sort(
                key=lambda span: (self.kinds.index(span.kind), span.start)
            )
        return results

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` array of ``kind``, ``start``, exclusive ``end`` and ``by_rule`` structs.

        Spans are sorted by kind, in ``kinds`` order, then by start. Rule matches of different kinds
        may overlap. Null and empty texts have no spans.
        """

        @F.arrow_udf(from_arrow_type(_ARROW_SPANS))
        def personal_spans(texts: pa.Array) -> pa.Array:
            span_batches = (
                self.spans(batch.to_pylist()) for batch in iter_text_batches(texts)
            )
            return pa.concat_arrays(
                [pa.array(spans, _ARROW_SPANS) for spans in span_batches]
            )

        return docs.withColumn("spans", personal_spans(text_or_empty()))


def _iter_training_excerpts(
    text: str, spans: Sequence[dict], kinds: Sequence[str], seed: int
) -> Iterator[dict]:
    """Yield tagged excerpts around a text's spans, hard negatives and one random position.

    Each has a full window of context on both sides, so training can crop a window at any offset.
    """
    rng = np.random.default_rng([seed, zlib.crc32(text.encode())])
    tagged = np.zeros((len(text) + 2 * WINDOW, 2), np.uint8)
    tagged[:, 0] = np.pad(encode_symbols(text), WINDOW, constant_values=PADDING)
    for span in spans:
        tagged[WINDOW + span["start"] : WINDOW + span["end"], 1] = (
            kinds.index(span["kind"]) + 1
        )

    def build_excerpt(
        group: str, start: int, end: int, span_text: str = "", tag: int = 0
    ) -> dict:
        middle = np.column_stack(
            [encode_symbols(span_text), np.full(len(span_text), tag, np.uint8)]
        )
        prefix = tagged[start : start + WINDOW]
        suffix = tagged[end + WINDOW : end + 2 * WINDOW]
        return {"group": group, "marked": np.vstack([prefix, middle, suffix]).tobytes()}

    for span in spans:
        kind, start, end = span["kind"], span["start"], span["end"]
        span_text, tag = text[start:end], kinds.index(kind) + 1
        yield build_excerpt(kind, start, end, span_text, tag)
        if kind in _OBFUSCATIONS:
            pattern, replacement = _OBFUSCATIONS[kind][
                rng.integers(len(_OBFUSCATIONS[kind]))
            ]
            yield build_excerpt(
                kind, start, end, re.sub(pattern, replacement, span_text), tag
            )
            yield build_excerpt(
                "fragment", start, end, span_text[~rng.integers(_MAX_FRAGMENT_LENGTH) :]
            )
    candidates = [match.start() for match in _HARD_NEGATIVE_PATTERN.finditer(text)]
    for offset in rng.permutation(
        [pos for pos in candidates if not tagged[WINDOW + pos, 1]]
    )[:2]:
        yield build_excerpt("lookalike", offset, offset)
    offset = rng.integers(len(text) + 1)
    yield build_excerpt("prose", offset, offset)


def _sample_windows(
    groups: Sequence[Sequence[np.ndarray]], rng: np.random.Generator
) -> tuple:
    """Sample windows evenly across the excerpt groups and return their symbols and tags."""
    windows = []
    for i in range(max(_WINDOWS_PER_STEP, len(groups))):
        group = groups[i % len(groups)]
        excerpt = group[rng.integers(len(group))]
        windows.append(excerpt[rng.integers(len(excerpt) - WINDOW + 1) :][:WINDOW])
    return tuple(np.array(windows).T)


def _collect_span_kinds(df: DataFrame) -> tuple[str, ...]:
    """Validate the ``spans`` column and return ``KINDS`` followed by any custom kinds in it."""
    spans_df = df.selectExpr("length(text) AS room", "explode(spans) AS span")
    is_valid = F.expr("0 <= span.start AND span.start < span.end AND span.end <= room")
    kinds_df = (
        spans_df.select(F.when(is_valid, F.col("span.kind")))
        .distinct()
        .limit(_MAX_KINDS + 1)
    )
    custom_kinds = {kind for (kind,) in kinds_df.collect()} - set(KINDS)
    if None in custom_kinds:
        raise InputError(
            "every label needs a kind, and a start before an end within its text"
        )
    if len(KINDS) + len(custom_kinds) > _MAX_KINDS:
        raise InputError(f"the tagger cannot tell more than {_MAX_KINDS} kinds apart")
    return (*KINDS, *sorted(custom_kinds))


def fit_span_finder(
    docs: DataFrame,
    spans: str | None = None,
    sample_rows: int = 5_000,
    excerpts_per_group: int = 1_000,
    hidden_size: int = 10,
    steps: int = 400,
    seed: int = DEFAULT_SEED,
) -> SpanFinder:
    """Train the tagger on the label column named by ``spans``, or on rule matches if omitted.

    Each label has an arbitrary ``kind``, a ``start`` and an ``end``; a null array means unlabelled.
    Executors extract excerpts from up to ``sample_rows`` texts. Training uses up to
    ``excerpts_per_group`` excerpts for each kind and each of three groups of negative examples.
    If the sample contains no spans, the returned finder uses rules only.
    """
    label_cols = [F.col(spans).alias("spans")] if spans else []
    df = docs.select(
        F.lit(0).alias("label"), text_or_empty().alias("text"), *label_cols
    ).dropna()
    sample_df = sample_per_class(
        df, count_per_class(df), sample_rows, seed
    ).repartition("place")
    kinds = _collect_span_kinds(df) if spans else KINDS
    if not spans:
        sample_df = SpanFinder().find(sample_df)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            records = [
                record
                for row in rows
                for record in _iter_training_excerpts(*row, kinds, seed)
            ]
            yield pa.RecordBatch.from_pylist(records)

    excerpts_df = sample_df.select("text", "spans").mapInArrow(
        extract_excerpts, "group string, marked binary"
    )
    train_df = top_rows(
        excerpts_df, ["group"], [F.xxhash64("marked")], excerpts_per_group
    )
    groups = {}
    for group, excerpt_bytes in sorted(train_df.select("group", "marked").collect()):
        groups.setdefault(group, []).append(
            np.frombuffer(excerpt_bytes, np.uint8).reshape(-1, 2)
        )
    if groups.keys().isdisjoint(kinds):
        return SpanFinder()
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(rng, len(kinds) + 1, hidden_size)
    tagger.train(lambda: _sample_windows(list(groups.values()), rng), steps)
    return SpanFinder(tagger, kinds)


def _redact_text(text: str | None, spans: Sequence[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span with ``<kind>``, merging overlapping spans. Null text stays null."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact_batch(text, spans)
