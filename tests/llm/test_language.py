"""Test cross-parsing against brute force, and language identification on held-out texts."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm.automata import CrossParser, build_suffix_automaton
from claimrisk.llm.language import LanguageModel, fit_language_model
from claimrisk.llm.queries import document_languages
from tests.llm.texts import bag, corpus, prose
from tests.support import as_dict

SYLLABLES = {
    "xx": "ba ko ri mu te sa li no",
    "yy": "ba ki ro mu ta se lu ni",
    "zz": "жа по ры ми",
}


def _count_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abé \0", max_size=60), min_size=1, max_size=3),
    st.lists(st.text("abcé \0", max_size=30), min_size=1, max_size=4),
)
def test_phrase_counts_match_reference_greedy_parse(references, texts):
    references = [reference.encode() for reference in references]
    texts = [text.encode() for text in (*texts, texts[0] * 120)]
    parser = CrossParser(
        [build_suffix_automaton(reference) for reference in references]
    )
    actual = parser.phrases(
        np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)])
    )
    assert actual.tolist() == [
        [_count_phrases(text, ref) for ref in references] for text in texts
    ]


def test_long_text_predictions_match_unchunked_parse(spark):
    references = {
        lang: f"{prose(1, 50, syllables)} aaaaaaa".encode()
        for lang, syllables in SYLLABLES.items()
    }
    automata = {lang: build_suffix_automaton(ref) for lang, ref in references.items()}
    model = LanguageModel(
        automata, {lang: len(ref) for lang, ref in references.items()}
    )
    mixed_texts = [
        f"{prose(n, 600)} {prose(n, 600, SYLLABLES['yy'])}" for n in range(2, 8)
    ]
    bits = np.log2([len(ref) + 256 for ref in references.values()]) + 4
    for row in model.predict(
        corpus(spark, enumerate([*mixed_texts, "a" * 9_000]))
    ).collect():
        costs = (
            [_count_phrases(row.text.encode(), ref) for ref in references.values()]
            * bits
            / bits.mean()
        )
        assert row.lang_pred == list(references)[costs.argmin()]
        assert row.score == pytest.approx(
            1 / np.exp(costs.min() - costs).sum(), rel=1e-9
        )


def test_distinguishes_similar_imbalanced_languages_using_full_text(spark):
    sizes = {"xx": 200, "yy": 12, "zz": 30}
    train_rows = [
        (0, prose(n, 60, SYLLABLES[lang]), lang)
        for lang in sizes
        for n in range(sizes[lang])
    ]
    model = fit_language_model(
        corpus(spark, [*train_rows, (0, "ba", "tiny"), (0, "bako", None)])
    )
    test_rows = [
        (0, prose(900 + n, 12, SYLLABLES[lang]), lang)
        for lang in sizes
        for n in range(20)
    ]
    test_rows.append(
        (0, f"{prose(1, 3000)} {prose(2, 9000, SYLLABLES['yy'])}".upper(), "yy")
    )
    predictions = model.predict(corpus(spark, test_rows)).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and predictions.score.between(0.9, 1).all()


def test_breaks_language_ties_alphabetically(spark):
    docs_df = corpus(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert bag(fit_language_model(docs_df).predict(docs_df), "lang_pred", "score") == {
        ("a", 0.5): 2
    }


def test_predicts_undetermined_for_text_without_letters_or_empty_model(odd, empty):
    model = fit_language_model(odd)
    predictions_df = model.predict(odd)
    assert bag(predictions_df.drop("lang_pred", "score")) == bag(odd.drop("score"))
    assert bag(predictions_df, "lang_pred", "score") == {
        ("und", 0.0): 5,
        ("xx", 1.0): 9,
    }
    assert as_dict(predictions_df, "text", "lang_pred")["123 ?!"] == "und"
    assert bag(fit_language_model(empty).predict(odd), "lang_pred", "score") == {
        ("und", 0.0): 14
    }
    assert model.predict(empty).isEmpty()


def test_identifies_language_of_held_out_sample_documents(spark, medium_tables):
    ground_truth = pd.read_parquet(f"{medium_tables}/documents.parquet")
    rows = document_languages(spark, medium_tables).toPandas().merge(ground_truth)
    assert len(rows) == len(ground_truth) and 0.28 < rows.held_out.mean() < 0.38
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
