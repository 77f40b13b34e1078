"""Word-window classifier: a bidirectional GRU with attention pooling (Yang et al. 2016).

The input at each time step is a word embedding concatenated with its character n-gram embedding.
Attention pools the time steps into one logit per window. When trained on class-balanced windows,
this logit is the window's log-likelihood ratio: its evidence for label 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimrisk.llm.batches import Windows, concat_ranges, start_offsets
from claimrisk.llm.lexicon import LexiconEntries, Lexicon
from claimrisk.llm.recurrent import (
    Gru,
    Parameters,
    lookup_embeddings,
    normal,
    sum_by_group,
)

# Keep windows short: attention saturates, so two high-scoring words only add up across windows.
WINDOW = 8

_EMBEDDING_DIM = 6
_BATCH_SIZE = 2048


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def build_word_windows(word_counts: np.ndarray) -> Windows:
    """Build overlapping windows from per-text word counts, covering each word exactly twice."""
    stride = WINDOW // 2
    window_counts = -(-word_counts // stride) + 1
    text_ids = np.repeat(np.arange(len(word_counts)), window_counts)
    centers = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
    starts = np.maximum(centers - stride, 0)
    ends = np.minimum(centers + stride, word_counts[text_ids])
    return Windows(
        text_ids, start_offsets(word_counts)[text_ids] + starts, ends - starts, WINDOW
    )


@dataclass(frozen=True)
class AttentionNetwork:
    parameters: Parameters

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, lexicon: Lexicon, hidden: int
    ) -> AttentionNetwork:
        def init_embeddings(strengths: np.ndarray) -> np.ndarray:
            table = normal(rng, 0.02, _EMBEDDING_DIM, len(strengths))
            table[0] += strengths / 4
            return table

        return cls(
            {
                # The last column is the out-of-vocabulary embedding.
                "words": init_embeddings(np.append(lexicon.word_strengths, 0)),
                "grams": init_embeddings(lexicon.gram_strengths),
                "gru": Gru.initial(rng, 2 * _EMBEDDING_DIM, hidden),
                "heads": normal(rng, 0.1, 2, 2 * hidden),
            }
        )

    def in_precision(self, dtype: type[np.floating]) -> AttentionNetwork:
        return AttentionNetwork(
            {name: param.astype(dtype) for name, param in self.parameters.items()}
        )

    def _vectors(self, entries: LexiconEntries) -> np.ndarray:
        """Build the embedding matrix: one column per word, plus a final zero column for padding."""
        ngram_vectors = self.parameters["grams"][:, entries.grams]
        subword_vectors = sum_by_group(
            ngram_vectors, entries.gram_owners, len(entries.words)
        )
        subword_vectors /= np.sqrt(np.maximum(entries.gram_counts, 1))
        vectors = np.vstack(
            [self.parameters["words"][:, entries.words], subword_vectors]
        )
        return np.pad(vectors, ((0, 0), (0, 1)))

    def _pool(self, layer: Gru, vectors: np.ndarray, token_ids: np.ndarray) -> tuple:
        """Return per-window logits, and per-step GRU outputs, attention weights and values."""
        outputs = layer.forward(lookup_embeddings(vectors, token_ids))
        scores, values = (self.parameters["heads"] @ outputs).swapaxes(0, 1)
        # Mask padding except at the first time step, so that an empty text still gets a score.
        scores[1:][token_ids[1:] == vectors.shape[1] - 1] = -np.inf
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (attention * values).sum(axis=0), outputs, attention, values

    def evidence(
        self, entries: LexiconEntries, token_ids: np.ndarray, word_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the window logits for each text.

        ``token_ids`` index into ``entries``, and ``word_counts`` gives the length of each text.
        """
        layer = Gru(self.parameters["gru"])
        vectors = self._vectors(entries)
        windows = build_word_windows(word_counts)
        batches = (
            batch.gather(token_ids, len(entries.words))
            for batch in windows.groups(_BATCH_SIZE)
        )
        logits = np.concatenate(
            [self._pool(layer, vectors, batch)[0] for batch in batches], dtype=float
        )
        return np.split(logits, np.flatnonzero(np.diff(windows.owners)) + 1)

    def gradients(
        self, entries: LexiconEntries, token_ids: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean log loss over a batch of windows.

        ``token_ids`` has one column per window and is padded with ``len(entries.words)``.
        """
        unique_ids, token_ids = np.unique(token_ids, return_inverse=True)
        entries = entries.of(unique_ids[unique_ids < len(entries.words)])
        layer = Gru(self.parameters["gru"], learning=True)
        vectors = self._vectors(entries)
        logits, outputs, attention, values = self._pool(layer, vectors, token_ids)
        d_values = attention * (logistic(logits) - labels) / len(labels)
        d_heads = np.stack([d_values * (values - logits), d_values], axis=1)
        d_inputs, d_gru = layer.backward(self.parameters["heads"].T @ d_heads)

        d_vectors = sum_by_group(d_inputs.swapaxes(0, 1), token_ids, vectors.shape[1])[
            :, :-1
        ]
        d_subwords = d_vectors[_EMBEDDING_DIM:] / np.sqrt(
            np.maximum(entries.gram_counts, 1)
        )
        num_words, num_ngrams = (
            self.parameters[name].shape[1] for name in ("words", "grams")
        )
        return {
            "words": sum_by_group(
                d_vectors[:_EMBEDDING_DIM], entries.words % num_words, num_words
            ),
            "grams": sum_by_group(
                d_subwords[:, entries.gram_owners], entries.grams, num_ngrams
            ),
            "gru": d_gru,
            "heads": (d_heads @ outputs.swapaxes(1, 2)).sum(axis=0),
        }
