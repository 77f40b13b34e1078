"""Find the minimum-cost edits that give a conversation a valid role sequence.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Only the one-letter role and fault codes of the turns are used here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from claimrisk.errors import InputError
from claimrisk.llm.audits import Transition, find_cheapest_paths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Maps each state to (expected role, next state).
_EXPECTED_TURNS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


class Repair(NamedTuple):
    """The result of repairing a conversation.

    Each item of ``turns`` is a row index (None if inserted) and a new role (None if unchanged).
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


@dataclass(frozen=True)
class TurnEditor:
    """Repairs conversations given the costs of Rerole, Delete and Insert edits; Keep is free.

    Blank and duplicate turns must be deleted. Retaining a truncated turn adds the ``truncated``
    penalty.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise InputError(
                "every edit must cost at least 1, and a truncated turn at least 0"
            )

    def _row_moves(self, role_code: str, fault: str) -> Iterator[Transition]:
        penalty = self.truncated if fault == TRUNCATED else 0
        for state, (expected_role, next_state) in _EXPECTED_TURNS.items():
            yield Transition(state, state, self.delete, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            if role_code == expected_role[0]:
                yield Transition(state, next_state, penalty, "K")
            else:
                yield Transition(state, next_state, self.rerole + penalty, "R")
            if role_code == "s" and state == START:
                yield Transition(state, AFTER_SYSTEM, penalty, "K")

    def _steps(
        self, roles: str, faults: str, is_last: bool
    ) -> Iterator[Iterable[Transition]]:
        insertion = [Transition(state, state, 0, "") for state in _EXPECTED_TURNS]
        insertion += [
            Transition(state, next_state, self.insert, "I")
            for state, (_, next_state) in _EXPECTED_TURNS.items()
        ]
        for role_code, fault in zip(roles, faults, strict=True):
            yield insertion
            yield self._row_moves(role_code, fault)
        if is_last:
            # Two consecutive insertions can only be optimal at the end, after a lone system turn.
            yield from (insertion, insertion)
            yield [Transition(state, END, 0, "") for state in (START, AFTER_ASSISTANT)]

    def repair(
        self, roles: str, faults: str, source: int = START, target: int = END
    ) -> Repair:
        """Return the minimum-cost repair of a conversation, or of a chunk between two states."""
        cost, audit = find_cheapest_paths(
            source, self._steps(roles, faults, target == END)
        )[target]
        turns, row_idx = [], 0
        for transition in audit.moves():
            if transition.letter != "D":
                role = (
                    None
                    if transition.letter == "K"
                    else _EXPECTED_TURNS[transition.source][0]
                )
                turns.append((None if transition.letter == "I" else row_idx, role))
            row_idx += transition.letter != "I"
        return Repair(cost, str(audit), turns)

    def crossings(self, roles: str, faults: str, is_last: bool) -> list[Transition]:
        """Summarize a conversation chunk as one transition per pair of states it can connect.

        Each transition's letter is the sort rank of its audit. All audits end on the chunk's last
        row, so none is a prefix of another, and ``route`` breaks ties the same way as a single
        pass over all rows.
        """
        transitions = []
        for source in _EXPECTED_TURNS:
            paths = find_cheapest_paths(source, self._steps(roles, faults, is_last))
            for rank, target in enumerate(
                sorted(paths, key=lambda state: paths[state].audit)
            ):
                transitions.append(
                    Transition(source, target, paths[target].cost, str(rank))
                )
        return transitions


def route(chunks: Iterable[Iterable[Transition]]) -> list[Transition]:
    """Select one transition from each chunk's ``crossings`` to minimize the total repair cost."""
    return find_cheapest_paths(START, chunks)[END].audit.moves()
