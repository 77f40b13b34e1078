"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.errors import InputError
from claimrisk.llm.personal_data import SpanFinder, fit_span_finder, redact
from claimrisk.llm.queries import personal_data_spans
from claimrisk.llm.span_rules import KINDS, find_rule_spans
from tests.llm.texts import bag, corpus, prose

ANNOTATED_SCHEMA = (
    "text string, marks array<struct<kind: string, start: int, end: int>>"
)


def _is_luhn_valid(digits: list[int]) -> bool:
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _reference_spans(text: str) -> list[tuple]:
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and _is_luhn_valid(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in zip(KINDS, patterns)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.+- (é\U0001f600",
    "x@y.z",
    "1.2",
    ".0255",
    ".256",
    "+1 ",
    "555-0100",
    "4111 1111",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111", ".3.4"]), max_size=12
    )
)
def test_rules_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_rule_spans(text)] == _reference_spans(text)


def test_rules_take_linear_time_on_long_runs():
    assert (
        find_rule_spans(
            "a" * 10**6 + " @b.c " + "7" * 10**6 + ".1.1.1 +1" + " " * 10**6
        )
        == []
    )


def _make_pii_value(kind: str, rng: random.Random) -> str:
    if kind == "email":
        name, host = (prose(rng.random(), 1) for _ in range(2))
        return f"{name}@{host}.{rng.choice(['example', 'test'])}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(100, 199):04}"
    digits = [4, *rng.choices(range(10), k=14)]
    return "".join(
        map(
            str,
            next(
                digits + [check_digit]
                for check_digit in range(10)
                if _is_luhn_valid(digits + [check_digit])
            ),
        )
    )


def _make_texts_with_pii(seeds: range, transform=str) -> list[tuple[str, tuple]]:
    """Build texts with one PII span each at a random offset, including across window boundaries."""
    cases = []
    for seed in seeds:
        rng, kind = random.Random(seed), KINDS[seed % 4]
        prefix = prose(seed, rng.randrange(1, 70))
        value = transform(_make_pii_value(kind, rng))
        text = f"{prefix} {value} {prose(-seed, 20)} in {rng.randrange(3000)}. {prose(seed, 30)}"
        cases.append((text, (kind, len(prefix) + 1, len(prefix) + 1 + len(value))))
    return cases


@pytest.fixture(scope="module")
def finder(spark) -> SpanFinder:
    rows = [(text, [span]) for text, span in _make_texts_with_pii(range(400))] + [
        ("unlabelled", None)
    ]
    return fit_span_finder(spark.createDataFrame(rows, ANNOTATED_SCHEMA), "marks")


def _make_text_with_name_or_address(seed: int) -> tuple[str, list[tuple]]:
    """Build an annotated text containing a synthetic name or street address."""
    first, last = prose(seed, 2, "ja ve du pe gy fo").title().split()
    entities = {
        "name": f"Dr. {first} {last}",
        "address": f"{seed % 97 + 1} {first} Street",
    }
    kind = list(entities)[seed % 2]
    prefix = prose(seed, 3 + seed % 40) + " "
    span = (kind, len(prefix), len(prefix) + len(entities[kind]))
    return f"{prefix}{entities[kind]} {prose(seed + 1, 25)}", [span]


def test_entity_types_without_rules_are_learned_from_labels(spark):
    train_df = spark.createDataFrame(
        map(_make_text_with_name_or_address, range(400)), ANNOTATED_SCHEMA
    )
    texts, spans = zip(*map(_make_text_with_name_or_address, range(1000, 1200)))
    predictions = fit_span_finder(train_df, "marks").spans(
        [f"{text} a@b.test" for text in texts]
    )
    assert all(row[0].kind == "email" and row[0].by_rule for row in predictions)
    true_positives = sum(
        span[:3] in expected
        for row, expected in zip(predictions, spans)
        for span in row
    )
    assert true_positives > 0.9 * len(spans) and true_positives > 0.9 * sum(
        len(row) - 1 for row in predictions
    )


@pytest.mark.parametrize("label", [(None, 0, 1), ("name", 2, 2), ("ip", 0, 5), None])
def test_rejects_invalid_labels(spark, label):
    with pytest.raises(InputError, match="every label"):
        fit_span_finder(
            spark.createDataFrame([("text", [label])], ANNOTATED_SCHEMA), "marks"
        )


def test_tagger_has_high_exact_match_precision_and_recall_on_held_out_spans(finder):
    texts, spans = zip(*_make_texts_with_pii(range(1000, 1400)))
    predictions = {
        (row, KINDS[tag - 1], *span) for row, tag, *span in finder.tagger.runs(texts)
    }
    true_positives = predictions & {(row, *span) for row, span in enumerate(spans)}
    assert len(true_positives) > 0.9 * len(spans) and len(true_positives) > 0.9 * len(
        predictions
    )


def test_tagger_detects_formats_missed_by_rules_without_false_positives(finder):
    def obfuscate(value: str) -> str:
        return value.replace("@", "[at]").removeprefix("+1 ")

    texts, spans = zip(*_make_texts_with_pii(range(2000, 2200), obfuscate))
    tagger_spans = [
        [span[:3] for span in row if not span.by_rule] for row in finder.spans(texts)
    ]
    assert sum(row == [span] for row, span in zip(tagger_spans, spans)) > 85
    assert not any(
        row for row, span in zip(tagger_spans, spans) if span[0] in ("ip", "card")
    )
    clean_texts = [
        f"{prose(seed, 300)} order 4111111111111112 of 2019" for seed in range(50)
    ]
    assert not any(finder.spans(clean_texts))


def test_preserves_edge_case_rows_and_redacts_pii_at_end_of_long_text(
    spark, finder, odd, empty
):
    result_df = finder.find(odd)
    assert bag(result_df.drop("spans")) == bag(odd.drop("spans"))
    assert bag(result_df.select(redact())) == bag(odd, "text")
    text = "\U0001f600 " + prose(1, 50_000)
    long_text_df = finder.find(corpus(spark, [(1, f"{text} +1 10.20.30.40, a@b.test")]))
    assert long_text_df.select(redact()).first()[0] == f"{text} <phone>, <email>"
    assert finder.find(empty).isEmpty()
    assert fit_span_finder(empty).tagger is None and fit_span_finder(odd).tagger is None


def test_sample_documents_include_all_rule_based_spans(spark, small_tables):
    texts = (
        pd.read_parquet(f"{small_tables}/documents.parquet").set_index("doc_id").text
    )
    rows = personal_data_spans(spark, small_tables).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = _reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
