"""Suffix automata (Blumer et al. 1985) and vectorized greedy parsing of texts against them."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np

from claimrisk.llm.batches import Windows, sliding_windows, start_offsets

# Sentinel for a free table slot; this byte never occurs in valid UTF-8.
_FREE_SLOT = 0xFF

# A text is parsed as parallel segments, each starting from the previous segment's end state.
SEGMENT_LENGTH = 512
_PARSE_BATCH_SIZE = 16_384


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the minimal automaton whose paths from state 0 are the substrings of ``reference``."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the automaton as a flat transition table, compressed by row displacement.

    A state is identified by its row offset. Slot ``state + byte`` belongs to that state if its low
    eight bits equal ``byte``; the higher bits then hold the next state. State 0 is the dead state
    and state 1 is the start state. Table size scales with the reference, not with the alphabet.
    """
    transitions = _build_transitions(reference)
    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        row_mask = sum(1 << byte for byte in row)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= row_mask
        offsets.append(offset)
    table = [_FREE_SLOT] * (offset + 256)
    for offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return np.array(table, np.int64)


class CrossParser:
    """Splits texts into the longest phrases that occur in a reference (Ziv and Merhav 1993)."""

    def __init__(self, automata: Sequence[np.ndarray]) -> None:
        self._dead = start_offsets(np.array([len(table) for table in automata]))[
            :, None
        ]
        self._table = np.concatenate(
            [table + (offset << 8) for table, offset in zip(automata, self._dead)]
        )
        start_slots = self._table[self._dead + 1 + np.arange(256)]
        self._restart = np.where(
            start_slots & 0xFF == np.arange(256), start_slots >> 8, self._dead
        )

    def _parse(self, data: np.ndarray, segments: Windows, states: np.ndarray) -> tuple:
        """Return the end states and the number of phrases started in each segment (column)."""
        counts = np.zeros(states.shape, np.int16)
        for byte, is_valid in zip(segments.gather(data, _FREE_SLOT), segments.filled()):
            slots = self._table.take(states + byte)
            is_new_phrase = slots.astype(np.uint8) != byte
            states = np.where(
                is_new_phrase, self._restart.take(byte, axis=1), slots >> 8
            )
            counts += is_new_phrase & is_valid
        return states, counts

    def phrases(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count phrases per text (row) and automaton (column). An unknown byte is its own phrase.

        Each segment initially starts a new phrase, then is reparsed until its start state matches
        the previous segment's end state. Parses converge quickly, usually in one extra pass.
        """
        segments = sliding_windows(lengths, SEGMENT_LENGTH, 0)
        batch_size = max(1, _PARSE_BATCH_SIZE // len(self._dead))
        start_states = np.repeat(self._dead, len(segments.owners), axis=1)
        end_states = np.empty_like(start_states)
        counts = np.empty_like(start_states)
        boundaries = np.flatnonzero(np.diff(segments.owners) == 0) + 1
        pending = np.arange(start_states.shape[1])
        for iteration in itertools.count(1):
            for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
                parsed = self._parse(
                    data, segments.part(batch), start_states.take(batch, axis=1)
                )
                end_states[:, batch], counts[:, batch] = parsed
            pending = boundaries[
                (start_states[:, boundaries] != end_states[:, boundaries - 1]).any(
                    axis=0
                )
            ]
            if not len(pending):
                return np.add.reduceat(
                    counts.T, start_offsets(np.bincount(segments.owners))
                )
            if iteration > 2:
                # Periodic text may never resynchronize, so reparse each text's segments in order.
                pending = pending[np.diff(segments.owners[pending], prepend=-1) > 0]
            start_states[:, pending] = end_states[:, pending - 1]
