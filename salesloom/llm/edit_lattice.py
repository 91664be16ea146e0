"""Edit lattice for making a conversation's role sequence match ``(s?(ua)+)?``.

A node is a pair of (rows consumed, role state). Rows are encoded as a *shape* string with one
symbol per row: the role's initial ('x' for anything but s, u or a), upper-cased if the text is
truncated, or ``UNUSABLE``. A conversation's last row is followed by ``END``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

from salesloom.llm.two_way_search import Edge, Node, find_shortest_path

UNUSABLE, END = "-", "$"

KEEP, REROLE, DELETE, INSERT = "KRDI"

STATES = SILENT, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

_TRANSITIONS = {
    (SILENT, "s"): AFTER_SYSTEM,
    (SILENT, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; retained truncated rows add a ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit must cost at least 1, and a truncated row at least 0"
            )


class Move(NamedTuple):
    """A transition from state ``before`` to state ``after`` that consumes ``rows`` (0 or 1)."""

    label: Any
    cost: int
    before: int
    after: int
    rows: int = 1


class Edit(NamedTuple):
    """An edit to ``row``, or an insert before it. ``role`` is set only if a role is assigned."""

    letter: str
    row: int
    role: str | None
    cost: int


class _Layer:
    """The moves at one lattice position, indexed by source state and by target state."""

    def __init__(self, moves: Iterable[Move]) -> None:
        self.leaving = defaultdict(list)
        self.entering = defaultdict(list)
        for move in moves:
            self.leaving[move.before].append(move)
            self.entering[move.after, move.rows].append(move)


class EditLattice:
    """Finds minimum-cost edit sequences, breaking ties by the ASCII order of their edit codes."""

    def __init__(self, costs: EditCosts) -> None:
        self._layers = {
            symbol: _Layer(_generate_moves(symbol, costs))
            for symbol in f"suaxSUAX{UNUSABLE}{END}"
        }

    def edits(
        self, shape: str, before: int = SILENT, after: int = SILENT
    ) -> list[Edit] | None:
        """Return the minimum-cost edits for ``shape`` between two states, or None if unreachable.

        A complete conversation starts and ends in ``SILENT``.
        """
        path = _search([self._layers[symbol] for symbol in shape], before, after)
        return path and [
            Edit(
                edit_code,
                row - (edit_code != INSERT),
                _new_role(edit_code, state),
                cost,
            )
            for edit_code, cost, (row, state) in path
            if edit_code
        ]

    def passages(self, shape: str) -> list[Move]:
        """Summarise a segment as one move per reachable pair of states.

        Each move is labelled with the lexicographic rank of its edit codes.
        """
        paths = []
        for before, after in product(STATES, STATES):
            if edits := self.edits(shape, before, after):
                edit_codes = "".join(edit.letter for edit in edits)
                paths.append(
                    (edit_codes, sum(edit.cost for edit in edits), before, after)
                )
        return [Move(rank, *path[1:]) for rank, path in enumerate(sorted(paths))]


def find_boundary_states(segment_moves: Iterable[Iterable[Move]]) -> list[int]:
    """Return each segment's start state in the optimal repair, followed by the final state.

    ``segment_moves`` holds the ``passages`` of each segment. A segment's edit sequences end at its
    last row, so none is a prefix of another. The smallest labels therefore give the
    lexicographically smallest sequence overall.
    """
    path = _search([_Layer(moves) for moves in segment_moves], SILENT, SILENT)
    return [SILENT, *(state for _, _, (_, state) in path)]


def _generate_moves(symbol: str, costs: EditCosts) -> Iterator[Move]:
    penalty = costs.truncated if symbol.isupper() else 0
    for state in STATES:
        next_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        yield Move(INSERT, costs.insert, state, next_state, rows=0)
        if symbol != END:
            yield Move(DELETE, costs.delete, state, state)
        elif state in (SILENT, AFTER_ASSISTANT):
            yield Move("", 0, state, SILENT)
        if symbol not in (UNUSABLE, END):
            yield Move(REROLE, costs.rerole + penalty, state, next_state)
        if (state, symbol.lower()) in _TRANSITIONS:
            yield Move(KEEP, penalty, state, _TRANSITIONS[state, symbol.lower()])


def _new_role(edit_code: str, state: int) -> str | None:
    return _ROLE_BY_STATE[state] if edit_code in (REROLE, INSERT) else None


def _search(layers: Sequence[_Layer], before: int, after: int) -> list[Edge] | None:
    # The empty layer is a sentinel after the last position and, as index -1, before the first.
    padded = [*layers, _Layer(())]

    def get_out_edges(node: Node) -> list[Edge]:
        pos, state = node
        return [
            (m.label, m.cost, (pos + m.rows, m.after))
            for m in padded[pos].leaving[state]
        ]

    def get_in_edges(node: Node) -> list[Edge]:
        pos, state = node
        moves = padded[pos].entering[state, 0] + padded[pos - 1].entering[state, 1]
        return [(m.label, m.cost, (pos - m.rows, m.before)) for m in moves]

    return find_shortest_path(
        (0, before), (len(layers), after), get_out_edges, get_in_edges
    )
