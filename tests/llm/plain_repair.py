"""Reference conversation repair without a search tree, using backward dynamic programming and full enumeration."""

import hashlib
import re
from itertools import pairwise

from tests.llm.plain import WHITESPACE

# Maps the initial of the previous role ('' before the first turn) to the role that may follow it.
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def detect_faults(turns):
    seen = set()
    for _, role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((name for name, applies in checks.items() if applies), None)
        seen.add((role, text))


def find_best_repair_dp(roles, faults):
    """Return the cost and audit string of the cheapest repair. Up to three turns may be inserted at any position."""

    def apply_insertions(best):
        for _ in range(3):
            with_insertion = {
                prev: (best[role[0]][0] + 2, "I" + best[role[0]][1])
                for prev, role in NEXT_ROLE.items()
            }
            best = {prev: min(best[prev], with_insertion[prev]) for prev in best}
        return best

    best = apply_insertions(
        {prev: (0 if prev in ("", "a") else 10**9, "") for prev in NEXT_ROLE}
    )
    for role, fault in zip(roles[::-1], faults[::-1]):
        options, penalty = {prev: [(3, "D", prev)] for prev in best}, int(
            fault == "truncated"
        )
        for prev, next_role in (
            NEXT_ROLE.items() if fault in (None, "truncated") else []
        ):
            options[prev].append((2 + penalty, "R", next_role[0]))
            if role[:1] == next_role[0] or (prev, role[:1]) == ("", "s"):
                options[prev].append((penalty, "K", role[0]))
        chosen = {
            prev: min((c + best[to][0], e + best[to][1]) for c, e, to in edits)
            for prev, edits in options.items()
        }
        best = apply_insertions(chosen)
    return best[""]


def enumerate_repairs(roles, faults, cost=0, audit="", initials=""):
    """Yield the cost and audit string of every valid repair with at most three insertions."""
    for initial in "ua" if audit.count("I") < 3 else "":
        yield from enumerate_repairs(
            roles, faults, cost + 2, audit + "I", initials + initial
        )
    if not roles:
        yield from [(cost, audit)] * bool(re.fullmatch("(s?(ua)+)?", initials))
        return
    penalty = int(faults[0] == "truncated")
    keep_edits = [
        (penalty, "K", roles[0][0]),
        (2 + penalty, "R", "u"),
        (2 + penalty, "R", "a"),
    ]
    for edit_cost, edit, initial in [
        (3, "D", ""),
        *(keep_edits if faults[0] in (None, "truncated") else []),
    ]:
        yield from enumerate_repairs(
            roles[1:], faults[1:], cost + edit_cost, audit + edit, initials + initial
        )


def report(conv_id, turns):
    """Return the repair report row for one conversation, given as (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    roles = [row[1] for row in turns]
    faults = [*detect_faults(turns)]
    turn_numbers = {row[0] for row in turns} - {None}
    cost, audit = find_best_repair_dp(roles, faults)
    lines, input_turns = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(input_turns)
        if edit != "D":
            lines.append(
                f"{role if edit == 'K' else NEXT_ROLE[lines[-1][0] if lines else '']}:{text}"
            )
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        (prev[:1], curr[:1]) not in zip("sua", "uau") for prev, curr in pairwise(roles)
    )
    fault_counts = map(faults.count, ["blank", "duplicate", "truncated"])
    return (
        conv_id,
        n_gaps,
        *fault_counts,
        n_illegal,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
