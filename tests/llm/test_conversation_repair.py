"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest

from wxspark.llm.conversation_repair import repair, summarise
from wxspark.llm.turn_alignment import CLOSING, COSTS, choose, options


def cheapest(signs: str) -> tuple[int, str]:
    """The cheapest audit, the least of equals, by uniform-cost search."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, said = heapq.heappop(queue)
        if i == len(signs) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        key = (i, said[-1:], len(said) > 1)
        if key in done:
            continue
        done.add(key)
        nexts = [("I", 5, i, said + x) for x in "ua"]
        if i < len(signs):
            sign = signs[i]
            nexts.append(("D", 2, i + 1, said))
            if sign != "x":
                more = 5 * sign.isupper()
                nexts += [("K", more, i + 1, said + sign.lower()), *(("R", 1 + more, i + 1, said + x) for x in "ua")]
        for letter, price, at, now in nexts:
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(queue, (cost + price, audit + letter, at, now))
    raise AssertionError


@pytest.mark.parametrize("run", [1, 3, 16])
def test_edits_are_the_cheapest_and_first_in_order(run):
    rng = random.Random(3)
    for _ in range(600):
        signs = "".join(rng.choices("suaSUAx-O", k=rng.randint(1, 11)))
        chosen = choose([options(signs[i : i + run]) for i in range(0, len(signs), run)])
        audit = "".join(o.audit for o in chosen) + CLOSING[chosen[-1].leave]
        cost = sum(o.cost for o in chosen) + COSTS["I"] * len(CLOSING[chosen[-1].leave])
        assert (cost, audit) == cheapest(signs), signs


def expected(rows: list[tuple]) -> tuple:
    rows = [(turn, *(" " if x is None else x for x in said)) for turn, *said in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen, signs = [], set(), ""
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else ""
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signs += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        faults.append(fault)
    cost, audit = cheapest(signs)
    said, out, i = "", [], 0
    for edit in audit:
        new = "assistant" if said[-1:] == "u" else "user"
        if edit != "D":
            role, text = (rows[i][1] if edit == "K" else new, rows[i][2]) if edit != "I" else (new, "")
            out.append(f"{role}:{text}")
            said += role[0]
        i += edit != "I"
    turns = [r[0] for r in rows if r[0] is not None]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_conversations_of_any_length(spark):
    rng, conversations = random.Random(4), {}
    for i in [*range(60), None]:
        size = 300 if i == 7 else rng.randint(1, 9)
        conversations[i] = [
            (rng.choice([None, *range(2 * size)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(["", None, " \t", f"Yes {rng.random()}.", "Same!", "cut off\n", f"Why {rng.random()}? \x0b"]))
            for _ in range(size)
        ]
    rows = [(i, *row, "clash") for i, own in conversations.items() for row in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r[0]: tuple(r)[1:] for r in summarise(repair(turns.repartition(7))).collect()}
    assert got == {i: expected(own) for i, own in conversations.items()}


def test_empty_table(spark):
    assert summarise(repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
