"""Telemetry bodies of every shape, invented for the test, decoded by both record paths."""

from __future__ import annotations

from datetime import datetime

from wxspark import schemas
from wxspark.operators import telemetry as tm

# made-up poll bodies covering the shapes the service may send
BODIES = [
    (1, 200, '[{"time": "2026-01-01T00:10:00", "sensor": "t", "value": -3.5}, 7, "x", '
             '{"time": "2026-01-01T00:20:00.5", "sensor": "t", "value": null}]'),
    (2, 200, '{"time": ["2026-01-01T00:10:00", "2026-01-01T00:20:00"], "sensor": ["t"], "value": [1, "2.5", 3]}'),
    (3, 200, '{"time": "2026-01-01T00:10:00", "sensor": ["t"], "value": [4.0]}'),
    (4, 200, '[]'),
    (5, 200, 'not json'),
    (6, 200, '[{"time": "01/01/2026 00:10", "sensor": 5, "value": true}]'),
    (7, 401, '{"status": 401, "error": "Unauthorized", "message": "made-up refusal"}'),
    (8, 500, '<html>oops</html>'),
]


def polls(spark):
    rows = [
        (pid, "s1", datetime(2026, 1, 1, 1), "2026-01-01T00:00:00", "2026-01-01T00:15:00", code, body)
        for pid, code, body in BODIES
    ]
    return spark.createDataFrame(rows, schemas.TEL_POLLS)


def test_records_from_every_shape(spark):
    got = sorted(
        (r.poll_id, r.pos, None if r.time is None else r.time.isoformat(), r.sensor, r.value)
        for r in tm.json_records(polls(spark)).collect()
    )
    assert got == [
        (1, 0, "2026-01-01T00:10:00", "t", -3.5),
        (1, 3, "2026-01-01T00:20:00.500000", "t", None),
        (2, 0, "2026-01-01T00:10:00", "t", 1.0),
        (2, 1, "2026-01-01T00:20:00", None, None),
        (2, 2, None, None, 3.0),
        (3, 0, None, "t", 4.0),
        (6, 0, None, None, None),
    ]


def test_record_counts_agree_with_records(spark):
    counts = {r.poll_id: (r.outcome, r.records) for r in tm.response_status_split(polls(spark)).collect()}
    assert counts == {1: ("data", 2), 2: ("data", 3), 3: ("data", 1), 4: ("data", 0), 5: ("data", 0),
                      6: ("data", 1), 7: ("error", 0), 8: ("error", 0)}


def test_errors_and_window_flags(spark):
    errors = {r.poll_id: (r.error, r.message) for r in tm.telemetry_errors(polls(spark)).collect()}
    assert errors == {7: ("Unauthorized", "made-up refusal"), 8: (None, None)}
    flags = {(r.poll_id, r.pos): r.in_window for r in tm.telemetry_table(polls(spark)).collect()}
    assert flags[(1, 0)] is True and flags[(1, 3)] is False and flags[(2, 2)] is None
