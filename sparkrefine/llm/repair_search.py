"""Find minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using depth-first branch and bound.

The input is a *shape* string with one character per turn: the role's initial (s, u, a, or x for any other), uppercased
if the text is truncated, or "-" if the turn must be deleted. "$" ends a conversation. Each character maps to a layer of
transitions between grammar states. Consecutive layers can be collapsed into one, so long conversations can be solved
in chunks.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

# Grammar states: initial; after the system turn; after a user turn; after an assistant turn; terminal.
START, PRIMED, ASKED, ANSWERED, DONE = STATES = range(5)
MUST_GO, CLOSING = "-", "$"

REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

# Maps each state to its expected role and next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", ASKED),
    PRIMED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# The search may revisit a node each time its cost improves, so longer inputs are collapsed in blocks of this many layers.
_BLOCK_SIZE = 12


class Transition(NamedTuple):
    """A sequence of edits leading to ``state``. The smallest transition in tuple order is the best.

    ``audit`` is the edit script, with one letter per edit: K (keep), R (reassign role), D (delete) or I (insert).
    """

    cost: float
    audit: str
    state: int


Layer = Sequence[Sequence[Transition]]
"""The outgoing transitions of each state, sorted by edit script."""


def _generate_transitions(symbol: str, state: int) -> Iterator[Transition]:
    """Yield the candidate transitions from ``state`` for one shape character.

    Inserting before a deletion, or twice before a turn, is omitted: it never beats inserting later or not at all.
    """
    if state == DONE:
        return
    if symbol == CLOSING:
        n_missing = {PRIMED: 2, ASKED: 1}.get(state, 0)
        yield Transition(n_missing * INSERT_COST, "I" * n_missing, DONE)
        return
    yield Transition(DELETE_COST, "D", state)
    if symbol == MUST_GO:
        return
    penalty = TRUNCATED_COST * symbol.isupper()
    if state == START and symbol in "sS":
        yield Transition(penalty, "K", PRIMED)
    for cost, prefix, current_state in (penalty, "", state), (
        penalty + INSERT_COST,
        "I",
        _EXPECTED_TRANSITIONS[state][1],
    ):
        role, next_state = _EXPECTED_TRANSITIONS[current_state]
        edit, edit_cost = ("K", 0) if symbol.lower() == role[0] else ("R", REROLE_COST)
        yield Transition(cost + edit_cost, prefix + edit, next_state)


def build_layers(shape: str) -> list[Layer]:
    """Build one transition layer for each character of a shape."""
    layer_by_symbol = {
        symbol: [
            sorted(_generate_transitions(symbol, state), key=lambda t: t.audit)
            for state in STATES
        ]
        for symbol in {*shape}
    }
    return [layer_by_symbol[symbol] for symbol in shape]


def _find_greedy_path(
    layers: Sequence[Layer], start_state: int, goal_state: int
) -> Transition:
    """Take the cheapest transition at each layer to seed the incumbent; the cost is infinite if this misses the goal."""
    path = Transition(0, "", start_state)
    for layer in layers:
        transition = min(
            layer[path.state], default=Transition(math.inf, "", goal_state)
        )
        path = Transition(
            path.cost + transition.cost, path.audit + transition.audit, transition.state
        )
    return path if path.state == goal_state else Transition(math.inf, "", goal_state)


def _compress_layers(layers: Sequence[Layer]) -> Sequence[Layer]:
    while len(layers) > _BLOCK_SIZE:
        layers = [
            collapse_layers(layers[start : start + _BLOCK_SIZE])
            for start in range(0, len(layers), _BLOCK_SIZE)
        ]
    return layers


def find_cheapest_path(
    layers: Sequence[Layer], start_state: int, goal_state: int
) -> Transition:
    """Return the minimum-cost path between two states, breaking ties by edit script. The cost is infinite if none exists.

    A prefix is pruned if its cost plus a lower bound for the suffix cannot beat the incumbent, or if an earlier
    prefix reached the same node at no greater cost. Prefixes are visited in edit script order, so the earlier one also
    wins ties. Once the stack is empty, the incumbent is optimal.
    """
    layers = _compress_layers(layers)
    min_costs = (
        min((t.cost for transitions in layer for t in transitions), default=0)
        for layer in reversed(layers)
    )
    suffix_bounds = [*accumulate(min_costs, initial=0)][::-1]
    incumbent = _find_greedy_path(layers, start_state, goal_state)
    best_costs = [[math.inf] * len(STATES) for _ in suffix_bounds]
    stack = [(0, 0, "", start_state)]
    while stack:
        depth, cost, edits, state = stack.pop()
        if (
            cost >= best_costs[depth][state]
            or (cost + suffix_bounds[depth], edits) >= incumbent[:2]
        ):
            continue
        best_costs[depth][state] = cost
        if depth < len(layers):
            for transition in reversed(layers[depth][state]):
                stack.append(
                    (
                        depth + 1,
                        cost + transition.cost,
                        edits + transition.audit,
                        transition.state,
                    )
                )
        elif state == goal_state:
            incumbent = Transition(cost, edits, state)
    return incumbent


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse consecutive layers into one that holds the best path from each state to every reachable state."""
    layers = _compress_layers(layers)

    def find_paths_from(start_state: int) -> list[Transition]:
        reachable = {start_state}
        for layer in layers:
            reachable = {t.state for state in reachable for t in layer[state]}
        return sorted(
            (
                find_cheapest_path(layers, start_state, goal_state)
                for goal_state in reachable
            ),
            key=lambda t: t.audit,
        )

    return [find_paths_from(start_state) for start_state in STATES]


def outline(layer: Layer) -> Layer:
    """Summarise a layer in constant size, replacing each edit script with its rank (same sort order) and target state."""
    return [
        [t._replace(audit=f"{rank}{t.state}") for rank, t in enumerate(transitions)]
        for transitions in layer
    ]


def trace_states(
    outlines: Sequence[Layer], start_state: int, goal_state: int
) -> list[int]:
    """Return the states on the best path through layers summarised by :func:`outline`, including both endpoints."""
    return [
        start_state,
        *map(int, find_cheapest_path(outlines, start_state, goal_state).audit[1::2]),
    ]


def replay_edits(
    shape: str, edits: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each output turn's shape index (None if inserted) and new role (None if kept)."""
    index = 0
    for edit in edits:
        if edit == "K" and shape[index] in "sS":
            state = PRIMED
            yield index, None
        elif edit != "D":
            role, state = _EXPECTED_TRANSITIONS[state]
            yield None if edit == "I" else index, None if edit == "K" else role
        index += edit != "I"
