"""Minimum-cost paths through a small automaton, with ties broken lexicographically by audit trail.

An audit trail records a path's transitions. Trails are linked lists with shared prefixes, so
appending copies nothing, and two trails are compared at the end of their longest common prefix in
logarithmic time using binary lifting.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Transition(NamedTuple):
    """A weighted edge between states, omitted from the audit trail if ``letter`` is empty."""

    source: int
    target: int
    cost: int
    letter: str


class AuditTrail:
    """An immutable list of transitions. ``ancestors[k]`` is the trail minus its last 2^k items."""

    __slots__ = ("ancestors", "digest", "length", "move")

    def __init__(
        self, parent: AuditTrail | None = None, transition: Transition | None = None
    ) -> None:
        self.move = transition
        self.ancestors = []
        self.length = 0
        self.digest = 0
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * _BASE + ord(transition.letter)) % _MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def then(self, transition: Transition) -> AuditTrail:
        return AuditTrail(self, transition) if transition.letter else self

    def prefix(self, length: int) -> AuditTrail:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def _spells(self, other: AuditTrail) -> bool:
        """Check whether an equal-length trail has the same letters, ruling out hash collisions."""
        if self.digest != other.digest:
            return False
        left, right = self, other
        while left is not right and left.length:
            if left.move.letter != right.move.letter:
                return False
            left = left.ancestors[0]
            right = right.ancestors[0]
        return True

    def __lt__(self, other: AuditTrail) -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left._spells(right):
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                prefixes = left.ancestors[level], right.ancestors[level]
                if not prefixes[0]._spells(prefixes[1]):
                    left, right = prefixes
        return left.move.letter < right.move.letter

    def moves(self) -> list[Transition]:
        transitions, node = [], self
        while node.length:
            transitions.append(node.move)
            node = node.ancestors[0]
        return transitions[::-1]

    def __str__(self) -> str:
        return "".join(transition.letter for transition in self.moves())


class Path(NamedTuple):
    """A path through the automaton, ordered by cost and then by audit trail."""

    cost: int
    audit: AuditTrail


def find_cheapest_paths(
    start_state: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, Path]:
    """Find the best path from ``start_state`` to each state reachable by one transition per step.

    Keeping one path per state is sufficient as long as no audit trail is a proper prefix of another
    that reaches the same state at the same step and cost.
    """
    paths = {start_state: Path(0, AuditTrail())}
    for transitions in steps:
        next_paths: dict[int, Path] = {}
        for transition in transitions:
            if (path := paths.get(transition.source)) is None:
                continue
            cost = path.cost + transition.cost
            best = next_paths.get(transition.target)
            if best is None or cost <= best.cost:
                candidate = Path(cost, path.audit.then(transition))
                next_paths[transition.target] = (
                    candidate if best is None else min(best, candidate)
                )
        paths = next_paths
    return paths
