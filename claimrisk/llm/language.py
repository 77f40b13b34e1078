"""Language identification by cross-parsing entropy.

A text is greedily split into the longest phrases found in each language's reference text. A closer
match produces longer phrases. Each phrase costs the bits needed to encode a pointer into the
reference, which makes references of different lengths comparable. The lowest-cost language is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.llm.automata import CrossParser, build_suffix_automaton
from claimrisk.llm.batches import normalize_letters, iter_text_batches, utf8_bytes
from claimrisk.llm.corpus import text_or_empty
from claimrisk.llm.samples import (
    MAX_CLASSES,
    count_per_class,
    excerpt,
    sample_per_class,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LENGTH_BITS = 4


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the suffix automaton and byte length of each reference text."""

    automata: Mapping[str, np.ndarray]
    reference_bytes: Mapping[str, int]

    def _best(self, parser: CrossParser, texts: pa.Array) -> pa.StructArray:
        # A phrase is encoded as a reference offset or one of 256 literal bytes, plus a length.
        bits = (
            np.log2(
                [self.reference_bytes[language] + 256 for language in self.automata]
            )
            + _LENGTH_BITS
        )
        costs = parser.phrases(*utf8_bytes(normalize_letters(texts))) * (
            bits / bits.mean()
        )
        scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        predictions = pa.array(list(self.automata)).take(costs.argmin(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, scores, 0.0),
            ],
            ["language", "score"],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, a softmax over negative normalized phrase counts.

        Ties are broken by language name. Texts that are null or contain no letters get ``und`` with
        score 0, as do all texts if the model has no languages.
        """
        if not self.automata:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )

        @F.arrow_udf("language string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = CrossParser(list(self.automata.values()))
            for texts in batches:
                yield pa.concat_arrays(
                    [self._best(parser, batch) for batch in iter_text_batches(texts)]
                )

        prediction = identify_language(text_or_empty())
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )


def _build_language_automaton(excerpts: pa.Table) -> pa.Table:
    texts = normalize_letters(excerpts.sort_by("place")["text"].combine_chunks())
    reference = "\n".join(texts.to_pylist()).encode()
    automaton = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {
            "label": excerpts["label"][:1],
            "bytes": [len(reference)],
            "table": [automaton],
        }
    )


def fit_language_model(
    labeled_docs: DataFrame,
    rows_per_language: int = 500,
    excerpt_chars: int = 400,
    seed: int = DEFAULT_SEED,
    max_languages: int = MAX_CLASSES,
) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` and a ``text`` with at least one letter.

    Each language's reference text consists of one excerpt of ``excerpt_chars`` characters from each
    of up to ``rows_per_language`` distinct texts. This limits the model, which every task holds in
    memory, to about 8 MB per language with the defaults. Input with more than ``max_languages``
    languages is rejected. The automata are built on the executors.
    """
    examples = labeled_docs.select(F.col("lang").cast("string").alias("label"), "text")
    valid_df = examples.filter(F.col("text").rlike(_LETTER))
    sample = sample_per_class(
        valid_df, count_per_class(examples, max_languages), rows_per_language, seed
    )
    excerpts = sample.withColumn("text", excerpt(excerpt_chars, seed)).groupBy("label")
    automata = excerpts.applyInArrow(
        _build_language_automaton, "label string, bytes bigint, table binary"
    )
    automaton_rows = sorted(automata.collect())
    return LanguageModel(
        {
            language: np.frombuffer(automaton, np.int64)
            for language, _, automaton in automaton_rows
        },
        {language: size for language, size, _ in automaton_rows},
    )
