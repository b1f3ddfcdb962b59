"""Viterbi lattice for repairing one chunk of a conversation.

The states follow the role order `(s?(ua)+)?`. Each row is encoded as one symbol: its role's initial (`o` for any other
role), upper-cased if its text is truncated, or `-` if it must be deleted. A cost vector holds the minimum cost from
each state to the end of the conversation. Edits depend only on relative costs, so vectors that differ by a constant
normalize to the same `shape`. Shapes are the only data exchanged between chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

USER, ASSISTANT = "user", "assistant"
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATION_COST = 3
OTHER_ROLE, UNUSABLE = "o", "-"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the expected (role, next state), and the roles to append if the conversation ends in that state.
_EXPECTED_TRANSITIONS = (
    (USER, AFTER_USER),
    (USER, AFTER_USER),
    (ASSISTANT, AFTER_ASSISTANT),
    (USER, AFTER_USER),
)
_MISSING_FINAL_ROLES = (), (USER, ASSISTANT), (ASSISTANT,), ()

Costs = Sequence[int]


def _list_transitions(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Return the transitions that consume one row as (edit ops, cost, next state), sorted by edit ops.

    Insertions and deletions commute, and two consecutive insertions are never optimal, so the optimal edit script
    needs at most one insertion, directly before a retained row.
    """
    transitions = [("D", DELETE_COST, state)]
    if symbol != UNUSABLE:
        for ops, cost, from_state in (
            ("", 0, state),
            ("I", INSERT_COST, _EXPECTED_TRANSITIONS[state][1]),
        ):
            cost += TRUNCATION_COST * symbol.isupper()
            role, next_state = _EXPECTED_TRANSITIONS[from_state]
            transitions.append((ops + "R", cost + REROLE_COST, next_state))
            if symbol.lower() == role[0]:
                transitions.append((ops + "K", cost, next_state))
            elif symbol.lower() == "s" and from_state == START:
                transitions.append((ops + "K", cost, AFTER_SYSTEM))
    return sorted(transitions)


_TRANSITIONS = {
    symbol: [_list_transitions(symbol, state) for state in STATES]
    for symbol in "suaoSUAO" + UNUSABLE
}


def shape(costs: Costs) -> str:
    """Normalize a cost vector by subtracting its minimum, and serialize it.

    There are few distinct shapes, because a few edits compensate for any difference in state.
    """
    return ",".join(str(cost - min(costs)) for cost in costs)


FINAL_SHAPE = shape([INSERT_COST * len(roles) for roles in _MISSING_FINAL_ROLES])


def compute_backward_costs(symbols: str, behind: str) -> list[Costs]:
    """Return the cost vector before each row and after the last, given `behind`, the shape at the chunk's end."""
    table = [_parse_costs(behind)]
    for symbol in reversed(symbols):
        table.append(_step_back(table[-1], symbol))
    return table[::-1]


def speculate(symbols: str) -> list[tuple[str, str]]:
    """Run a speculative backward pass that assumes the chunk ends the conversation.

    Returns a list with one run, as (shape at the chunk's end, shape at its start).
    """
    return [(FINAL_SHAPE, shape(compute_backward_costs(symbols, FINAL_SHAPE)[0]))]


def fix_up(
    symbols: str, runs: list[tuple[str, str]], shapes: Sequence[str]
) -> list[tuple[str, str]]:
    """Append a run for each shape, stopping early once its costs match the speculative run's up to a constant."""

    def compute_start_shape(behind: str) -> str:
        speculative_costs, costs = _parse_costs(FINAL_SHAPE), _parse_costs(behind)
        for symbol in reversed(symbols):
            speculative_costs, costs = _step_back(
                speculative_costs, symbol
            ), _step_back(costs, symbol)
            if (
                len(
                    {
                        cost - speculative_cost
                        for cost, speculative_cost in zip(costs, speculative_costs)
                    }
                )
                == 1
            ):
                return dict(runs)[FINAL_SHAPE]
        return shape(costs)

    return [*runs, *((behind, compute_start_shape(behind)) for behind in shapes)]


def exits(symbols: str, behind: str) -> list[tuple[str, str]]:
    """Return the (entry state, exit state) of the optimal path through the chunk for every entry state."""
    table = compute_backward_costs(symbols, behind)
    return [
        (str(state), str(_trace_min_cost_path(symbols, table, state)[-1][-1]))
        for state in STATES
    ]


def trace(
    symbols: str, behind: str, state: int, is_last: bool
) -> tuple[str, int, list[tuple[int | None, str | None]]]:
    """Return the chunk's edit script (audit), its cost, and the repaired turns.

    Each turn is (row index or None if inserted, new role or None if unchanged).
    """
    path = _trace_min_cost_path(symbols, compute_backward_costs(symbols, behind), state)
    turns = []
    for row_idx, (ops, _, next_state) in enumerate(path):
        if ops[0] == "I":
            role, state = _EXPECTED_TRANSITIONS[state]
            turns.append((None, role))
        if ops != "D":
            turns.append(
                (row_idx, _EXPECTED_TRANSITIONS[state][0] if ops[-1] == "R" else None)
            )
        state = next_state
    missing_roles = _MISSING_FINAL_ROLES[state] if is_last else ()
    edit_script = "".join(ops for ops, _, _ in path) + "I" * len(missing_roles)
    cost = sum(cost for _, cost, _ in path) + INSERT_COST * len(missing_roles)
    return edit_script, cost, turns + [(None, role) for role in missing_roles]


def _trace_min_cost_path(
    symbols: str, table: list[Costs], state: int
) -> list[tuple[str, int, int]]:
    """Select, for each row, the first transition that lies on a minimum-cost path.

    The edit ops determine the next state, so this yields the lexicographically smallest optimal edit script.
    """
    path = []
    for symbol, before, after in zip(symbols, table, table[1:]):
        path.append(
            next(
                edge
                for edge in _TRANSITIONS[symbol][state]
                if edge[1] + after[edge[2]] == before[state]
            )
        )
        state = path[-1][-1]
    return path


def _step_back(after: Costs, symbol: str) -> Costs:
    return [
        min([cost + after[next_state] for _, cost, next_state in edges])
        for edges in _TRANSITIONS[symbol]
    ]


def _parse_costs(serialized_shape: str) -> Costs:
    return [int(cost) for cost in serialized_shape.split(",")]
