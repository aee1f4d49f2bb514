"""Least edits that turn a run of chat turns into system, then user and assistant in turn.

Turns are written as signs: the role's initial (``s``, ``u``, ``a``, or ``-`` for any
other), in upper case if the text is cut off, or ``x`` if the turn must go. An audit names the edits
in order: ``D`` deletes a turn, ``I`` inserts one, ``K`` keeps one, ``R`` gives one
another role. The alternating roles are a grammar, so a run of turns can be aligned
with each possible stretch of it alone, and the results of consecutive runs joined.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf
from typing import NamedTuple

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF_COST = 5
#: What was said last: nothing yet, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns to add where a conversation would end otherwise.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {"s": "system", "u": "user", "a": "assistant"}


class Option(NamedTuple):
    enter: int
    leave: int
    cost: int
    audit: str


def _targets(enter: int, length: int) -> list[str]:
    """The stretches of the grammar of so many turns that can follow ``enter``."""
    pairs = "ua" * (length // 2 + 1)
    if enter == START and length:
        return [pairs[:length], ("s" + pairs)[:length]]
    return [("a" + pairs if enter == USER else pairs)[:length]]


def _align(signs: str, target: str, most: float) -> tuple[float, str]:
    """The cheapest edits from ``signs`` to ``target``, the least of equals; nothing if they cost over ``most``.

    Costs of the remaining turns are tabled as Wagner and Fischer do, within the band
    of Ukkonen: cells that only dearer edits can pass are left out. Nothing is
    inserted after the last turn.
    """
    n, m = len(signs), len(target)
    lean = lambda turns, places: 2 * (turns - places) if turns > places else 5 * (places - turns)
    costs = [[inf] * (m + 2) for _ in range(n + 1)]
    costs[n][m] = 0

    def edits(i: int, j: int):
        """Each possible edit in order of its letter, with the cost of all from there on."""
        sign = signs[i]
        yield "D", COSTS["D"] + costs[i + 1][j]
        yield "I", COSTS["I"] + costs[i][j + 1]
        if j < m and sign != "x":
            rest = costs[i + 1][j + 1] + (CUT_OFF_COST if sign.isupper() else 0)
            if sign.lower() == target[j]:
                yield "K", rest
            if target[j] != "s":
                yield "R", COSTS["R"] + rest

    for i in range(n - 1, -1, -1):
        for j in range(m, -1, -1):
            if lean(i, j) + lean(n - i, m - j) <= most:
                costs[i][j] = min(cost for _, cost in edits(i, j))
    if costs[0][0] > most or costs[0][0] == inf:
        return inf, ""
    audit, i, j = "", 0, 0
    while i < n:
        edit = next(letter for letter, cost in edits(i, j) if cost == costs[i][j])
        audit += edit
        i, j = i + (edit != "I"), j + (edit != "D")
    return costs[0][0], audit


@lru_cache(maxsize=100_000)
def options(signs: str) -> list[Option]:
    """The best edits of a run of turns for every state before and after it."""
    found = []
    for enter in (START, SYSTEM, USER, ASSISTANT):
        best: dict[int, tuple[float, str]] = {}
        for length in sorted(range(2 * len(signs) + 3), key=lambda m: abs(m - len(signs))):
            for target in _targets(enter, length):
                leave = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[target[-1]] if target else enter
                most = best.get(leave, (inf,))[0]
                if max(2 * (len(signs) - length), 5 * (length - len(signs))) <= most:
                    cost, audit = _align(signs, target, most)
                    if cost < inf:
                        best[leave] = min(best.get(leave, (inf, "")), (cost, audit))
        found += [Option(enter, leave, int(cost), audit) for leave, (cost, audit) in best.items()]
    return found


def choose(runs: list[list[Option]]) -> list[Option]:
    """The options of consecutive runs that cost least together, with the least audit of equals."""
    ahead = {state: COSTS["I"] * len(turns) for state, turns in CLOSING.items()}
    later = [ahead]
    for run in reversed(runs):
        ahead = {state: min((o.cost + ahead[o.leave] for o in run if o.enter == state), default=inf) for state in CLOSING}
        later.append(ahead)
    state, chosen = START, []
    for run, rest in zip(runs, reversed(later[:-1]), strict=True):
        chosen.append(min((o for o in run if o.enter == state), key=lambda o: (o.cost + rest[o.leave], o.audit)))
        state = chosen[-1].leave
    return chosen


def new_roles(signs: str, enter: int, audit: str) -> list[str | None]:
    """For each edit, the role it gives; nothing for turns that are kept or deleted."""
    said, at, roles = enter, 0, []
    for edit in audit:
        initial = None
        if edit != "D":
            initial = "a" if said == USER else "u"
            if edit == "K" and signs[at].lower() == "s":
                initial = "s"
            said = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[initial]
        roles.append(ROLES[initial] if edit in "RI" else None)
        at += edit != "I"
    return roles
