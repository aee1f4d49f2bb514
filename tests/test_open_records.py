"""Records of unknown shape against a plain version of the same rules. Bodies written here are made up."""

from __future__ import annotations

import json
import os

import pytest

from wxspark.operators.open_records import column_names, field_types, field_values, write_open_records
from wxspark.session import scratch_path

BODIES = [
    '[{"time": "1:00", "value": 1, "ok": true}, 7, null, {"value": 2.5, "Value": "x", "deep": {"a": [1, null]}}, {}]',
    '{"time": ["1:00", "2:00", null], "value": [3], "station": "a", "deep": [[1, 2], {"b": "ü"}], "none": []}',
    '{"error": "refused", "status": 401, "a.b `c`\\"": false, "": 0}',
    '{"value": 1, "value": 4, "big": 123456789012345678901, "whole": 9007199254740993}',
    '{"empty": [], "text": "lost"}', '{"none": null}', "[]", "{}", "3", '"text"', "{broken", "", None,
]


def records(body):
    try:
        found = json.loads(body)
    except (TypeError, ValueError):
        return
    if isinstance(found, list):
        yield from ((i, x) for i, x in enumerate(found) if isinstance(x, dict))
    elif isinstance(found, dict):
        lengths = [len(x) for x in found.values() if isinstance(x, list)]
        for i in range(max(lengths, default=1)):
            yield i, {k: (x[i] if i < len(x) else None) if isinstance(x, list) else x for k, x in found.items()}


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "bigint"
    return "double" if isinstance(value, int | float) else "string"


def expected(polls):
    cells = [(poll, pos, field, x) for poll, body in polls for pos, row in records(body) for field, x in row.items() if x is not None]
    kinds: dict[str, set] = {}
    for *_, field, x in cells:
        kinds.setdefault(field, set()).add(kind(x))
    types = {f: k.copy().pop() if len(k) == 1 else "double" if k == {"bigint", "double"} else "string" for f, k in kinds.items()}
    return {(poll, pos, field): (types[field], x) for poll, pos, field, x in cells}


def check(values, polls):
    want, rows = expected(polls), values.collect()
    assert values.columns == ["poll_id", "pos", "field", "type", "as_boolean", "as_bigint", "as_double", "as_string"]
    assert len(rows) == len(want)
    for row in rows:
        form, x = want[row.poll_id, row.pos, row.field]
        assert row.type == form
        held = {name: row[f"as_{name}"] for name in ("boolean", "bigint", "double", "string") if row[f"as_{name}"] is not None}
        assert list(held) == [form]
        value = json.loads(held[form]) if form == "string" and not isinstance(x, str) else held[form]
        assert value == (float(x) if form == "double" else x)


def test_made_up_bodies(spark):
    polls = list(enumerate(BODIES))
    answers = spark.createDataFrame(polls, "poll_id long, body string")
    path = scratch_path(spark, "answers")
    write_open_records(answers, path, ["poll_id"])
    check(field_values(spark, path, ["poll_id"]), polls)
    stored = spark.read.parquet(path)
    assert {"time", "value", "Value_2", "none"} <= set(stored.columns) or {"time", "Value", "value_2", "none"} <= set(stored.columns)
    assert stored.where("poll_id = 0").count() == 3  # an empty object is a record


def test_given_types_are_kept(spark):
    answers = spark.createDataFrame([(1, '{"a": 1, "b": "x"}')], "poll_id long, body string")
    path = scratch_path(spark, "answers")
    write_open_records(answers, path, ["poll_id"], types={"a": "double", "c": "string"})
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 0, 1.0, None)]


def test_answers_without_records(spark):
    answers = spark.createDataFrame([(1, None)], "poll_id long, body string")
    assert field_types(answers) == {}
    path = scratch_path(spark, "answers")
    write_open_records(answers, path, ["poll_id"])
    assert field_values(spark, path, ["poll_id"]).collect() == []


def test_column_names_differ_without_regard_to_case():
    assert column_names(["POS", "a", "A", "a_2", ""], ["pos"]) == {"POS": "POS_2", "a": "a", "A": "A_2", "a_2": "a_2_2", "": "field"}
