"""Repair of conversations: faulty turns found, and the least edits that make roles alternate.

A conversation may hold any share of all turns. Turns are therefore put in order over
all tasks, repeated ones are found by counting, and runs of 16 turns are aligned on
their own (``turn_alignment``). Only the runs' short results meet for a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wxspark.llm.turn_alignment import CLOSING, CUT_OFF_COST, COSTS, Option, choose, new_roles, options
from wxspark.session import stage

RUN_BITS = 4
SPACES = "\t\n\x0b\x0c\r "
OPTIONS = "array<struct<enter:int,leave:int,cost:long,audit:string>>"
EDITS = "array<struct<position:long,place:long,edit:string,role:string>>"
AUDITS = "conversation {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _fault(text: Column, first: Column) -> Column:
    said = F.rtrim(text, F.lit(SPACES))
    return F.when(said == "", "blank").when(first.isNull(), "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit of every conversation, in order of ``position``.

    Turns are taken in order of ``turn``, nulls first, then ``role`` and ``text``. A turn
    is ``blank``, ``duplicate`` (its role and text stood earlier in the conversation) or
    ``truncated`` (it ends without ``.``, ``!`` or ``?``), in this order; the first that
    fits is its ``fault``. The edits give the roles ``system``, then ``user`` and ``assistant`` in turn, or leave nothing:
    ``K`` keeps a turn (cost 0), ``R`` gives it another role (1), ``D`` deletes it (2;
    blank and duplicate turns must go) and ``I`` inserts an empty one (5); truncated
    turns that stay cost 5 more. Of the cheapest edits, those whose letters sort first are taken.

    Columns: ``conversation``, ``position``, ``edit``, ``turn``, ``role_before``, ``role``,
    ``text`` and ``fault``. Null roles and texts count as one space; null
    conversations are one. Roles are compared by their first character.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(as_) for name, as_ in ((role, "role"), (text, "text"))),
        F.monotonically_increasing_id().alias("arrival"),  # so that many equal rows are dealt over tasks, too
    )
    order = ["conversation", "turn", "role", "text", "arrival"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stage(placed.drop("arrival"), "turns")

    firsts = placed.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    judged = placed.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    judged = judged.withColumn("fault", _fault(F.col("text"), F.col("first"))).drop("first")

    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(F.translate(initial, "-", "o"))).otherwise(initial)
    runs = judged.groupBy("conversation", F.shiftright("place", RUN_BITS).alias("run")).agg(F.array_sort(F.collect_list(F.struct("place", sign.alias("sign")))).alias("turns"))
    runs = runs.select("conversation", F.col("turns")[0]["place"].alias("place"), F.array_join("turns.sign", "").alias("signs"))
    aligned = runs.withColumn("options", F.pandas_udf(lambda signs: signs.map(lambda x: [o._asdict() for o in options(x)]), OPTIONS)("signs"))
    together = aligned.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("place", "signs", "options"))).alias("runs"))
    edits = together.select("conversation", F.explode(F.pandas_udf(lambda runs: runs.map(_edits), EDITS)("runs")).alias("e")).select("conversation", "e.*")

    source = judged.select("place", "turn", F.col("role").alias("role_before"), "text", "fault")
    return edits.join(source, "place", "left").select(
        "conversation", "position", "edit", "turn", "role_before", F.coalesce("role", "role_before").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault",
    )


def _edits(runs: np.ndarray) -> list[dict]:
    """The edits of one conversation; an inserted turn has no place of its own."""
    chosen, out, at = choose([[Option(**o) for o in run["options"]] for run in runs]), [], 0
    for run, option in zip(runs, chosen, strict=True):
        at = run["place"]
        for k, (edit, role) in enumerate(zip(option.audit, new_roles(run["signs"], option.enter, option.audit), strict=True)):
            out.append({"position": at * 64 + k, "place": None if edit == "I" else at, "edit": edit, "role": role})
            at += edit != "I"
    closing = CLOSING[chosen[-1].leave]
    for k, role in enumerate(new_roles("", chosen[-1].leave, closing)):
        out.append({"position": at * 64 + k, "place": None, "edit": "I", "role": role})
    return out


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: its faults, the edits and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the least and the greatest, ``illegal``
    the neighbours whose roles don't follow each other, ``cost`` and ``audit`` the edits;
    ``repaired_sha256`` is the digest of all ``role:text``, joined by newlines. A digest
    needs its conversation's turns in order, so one task reads them, but holds only a batch of them.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                own = None if pd.isna(row.conversation) else row.conversation
                if now is None or now.conversation != own:
                    if now:
                        done.append(now.result())
                    now = _Summary(own)
                now.add(row)
            yield pd.DataFrame(done, columns=_Summary.COLUMNS)
        if now:
            yield pd.DataFrame([now.result()], columns=_Summary.COLUMNS)

    kind = edits.schema["conversation"].dataType.simpleString()
    ordered = edits.withColumn("turn", F.col("turn").cast("string")).repartition("conversation").sortWithinPartitions("conversation", "position")
    return ordered.mapInPandas(read, AUDITS.format(kind))


class _Summary:
    """What is known of a conversation after its edits so far."""

    COLUMNS = ("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, conversation: object):
        self.conversation, self.digest, self.audit = conversation, hashlib.sha256(), []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.empty = True

    def add(self, row) -> None:
        self.audit.append(row.edit)
        self.cost += COSTS[row.edit]
        if row.edit != "I":
            if row.fault in self.faults:
                self.faults[row.fault] += 1
                self.cost += CUT_OFF_COST if row.fault == "truncated" and row.edit != "D" else 0
            self.illegal += self.role is not None and self.role + row.role_before[:1] not in ("su", "ua", "au")
            self.role = row.role_before[:1]
            if row.turn is not None:
                turn = int(row.turn)
                self.turns += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if row.edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{row.role}:{row.text}".encode())
            self.empty = False

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
