"""Score whole texts for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.llm.attention import AttentionNetwork, build_word_windows
from claimrisk.llm.batches import (
    EncodedWords,
    normalize_letters,
    iter_text_batches,
    split_words,
    start_offsets,
)
from claimrisk.llm.corpus import text_or_empty
from claimrisk.llm.lexicon import Lexicon
from claimrisk.llm.passages import Calibration, max_passage_score
from claimrisk.llm.recurrent import Adam
from claimrisk.llm.samples import count_per_class, sample_per_class

THRESHOLD = 0.3

_WINDOWS_PER_LABEL = 576


@dataclass(frozen=True)
class ToxicityScorer:
    """An attention network and the lexicon that indexes its embeddings."""

    lexicon: Lexicon
    network: AttentionNetwork

    def worst_passages(self, texts: EncodedWords) -> np.ndarray:
        entries = self.lexicon.entries(texts.distinct)
        window_scores = self.network.evidence(entries, texts.codes, texts.counts)
        return np.array([max_passage_score(scores) for scores in window_scores])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer and its probability calibration.

    Both are None unless the training data contains both labels. The model then falls back to
    ``share``, the smoothed fraction of toxic labels, as a constant score.
    """

    share: float
    reader: ToxicityScorer | None = None
    calibration: Calibration | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = split_words(normalize_letters(texts))
        probs = self.share
        if self.reader:
            probs = self.calibration.probabilities(self.reader.worst_passages(words))
        return np.where(words.counts > 0, probs, 0.0)

    def _score(self) -> Column:
        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.probabilities(batch) for batch in iter_text_batches(texts)]
                )
            )

        return toxicity(text_or_empty())

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        A text that is null or has no words scores 0.
        """
        scored_df = docs.withColumn("score", self._score())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(self._score() < threshold)


@dataclass(frozen=True)
class ToxicityLearner:
    """Hyperparameters and training logic for the toxicity model.

    Training uses a seeded sample of at most ``rows_per_label`` documents and ``chars_per_label``
    characters per label. Documents are never truncated; those longer than ``longest_chars`` are
    excluded. These limits apply only to training: every text is scored in full.
    """

    rows_per_label: int = 3_000
    chars_per_label: int = 8_000_000
    longest_chars: int = 100_000
    entries: int = 4_096
    hidden: int = 8
    steps: int = 300
    seed: int = DEFAULT_SEED

    def train(
        self, texts: EncodedWords, labels: np.ndarray, prior: float
    ) -> ToxicityModel:
        """Fit on a sample with both labels. ``prior`` is the toxic fraction of the full corpus."""
        lexicon = Lexicon.learn(texts, labels, self.entries)
        scorer = ToxicityScorer(lexicon, self._trained_network(texts, labels, lexicon))
        calibration = Calibration.fit(scorer.worst_passages(texts), labels, prior)
        return ToxicityModel(prior, scorer, calibration)

    def _trained_network(
        self, texts: EncodedWords, labels: np.ndarray, lexicon: Lexicon
    ) -> AttentionNetwork:
        """Train on class-balanced minibatches, using one random window per sampled text."""
        rng = np.random.default_rng(self.seed)
        # Train in float64, since float32 would amplify rounding errors that differ between CPUs.
        network = AttentionNetwork.untrained(rng, lexicon, self.hidden).in_precision(
            np.float64
        )
        optimizer = Adam(network.parameters, rate=0.02, steps=self.steps)
        entries = lexicon.entries(texts.distinct)
        windows = build_word_windows(texts.counts)
        window_counts = np.bincount(windows.owners)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for _ in range(self.steps):
            rows = np.concatenate(
                [rng.choice(idx, _WINDOWS_PER_LABEL) for idx in class_indices]
            )
            window_idx = start_offsets(window_counts)[rows] + rng.integers(
                window_counts[rows]
            )
            batch = windows.part(window_idx).gather(texts.codes, len(entries.words))
            optimizer.step(network.gradients(entries, batch, labels[rows]))
        return network.in_precision(np.float32)

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        An id with multiple labels is toxic if any of them is 1. Null ids, other label values and
        null texts are dropped, and texts are deduplicated within each label.
        """
        model = self._fit_on_sample(docs, labels)
        # Release the sample's memory, which Arrow would otherwise hold throughout later stages.
        pa.default_memory_pool().release_unused()
        return model

    def _fit_on_sample(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
            "doc_id"
        )
        valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("label"))
        valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        class_sizes = count_per_class(valid_labels)
        prior = (class_sizes.get(1, 0) + 0.1) / (sum(class_sizes.values()) + 1.1)

        # Broadcast the sampled ids (at most 2 * rows_per_label) to avoid shuffling the texts.
        sampled_ids = sample_per_class(
            valid_labels, class_sizes, self.rows_per_label, self.seed, "doc_id"
        )
        texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
        texts = texts.groupBy("label", "text").agg(F.min("place").alias("place"))
        running_chars = F.sum(F.length("text")).over(
            Window.partitionBy("label").orderBy("place", "text")
        )
        texts = texts.filter(F.length("text") <= self.longest_chars).withColumn(
            "chars", running_chars
        )
        sample = texts.filter(F.col("chars") <= self.chars_per_label).toArrow()
        if len(sample["label"].unique()) < 2:
            return ToxicityModel(prior)
        sample = sample.sort_by(
            [("label", "ascending"), ("chars", "ascending")]
        ).combine_chunks()
        normalized = pa.concat_arrays(
            [
                normalize_letters(batch)
                for batch in iter_text_batches(sample["text"].chunk(0))
            ]
        )
        return self.train(split_words(normalized), sample["label"].to_numpy(), prior)
