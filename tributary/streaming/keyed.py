"""Step functions for the stream forms of count windows and height alerts.

Each is ``step(row, state) -> (outputs, state)`` with JSON-serialisable state,
for :func:`tributary.streaming.steps.keyed_steps_stream`; rows of a key arrive
in record order.  Ties for the tallest record go to the later record.
"""

from __future__ import annotations

from tributary.operators.alerts import CHANGE_BIG, NOT_STANDARD

FIELDS = ["partition", "offset", "age", "height", "gender"]

COUNT_WINDOW_SCHEMA = ("name string, window_index bigint, partition int, offset bigint, age int, height int, "
                       "gender string")
SLIDING_WINDOW_SCHEMA = ("name string, record_number bigint, partition int, offset bigint, age int, height int, "
                         "gender string")
ALERT_SCHEMA = "partition int, offset bigint, name string, height int, alert string"


def _record(row: dict) -> list:
    return [int(row["partition"]), int(row["offset"]), int(row["age"]), int(row["height"]), row["gender"]]


def tumbling_count_step(size: int = 3):
    """Tallest of each full group of ``size`` records; an unfinished group emits nothing."""
    def step(row: dict, state):
        n, best = state if state else (0, None)
        rec = _record(row)
        n += 1
        if best is None or rec[3] >= best[3]:
            best = rec
        if n % size:
            return [], [n, best]
        out = dict(zip(FIELDS, best), name=row["name"], window_index=n // size)
        return [out], [n, None]

    return step


def sliding_count_step(size: int = 5, slide: int = 2):
    """At every ``slide``-th record, the tallest of the last ``size`` records."""
    def step(row: dict, state):
        n, recent = state if state else (0, [])
        n += 1
        recent = (recent + [_record(row)])[-size:]
        if n % slide:
            return [], [n, recent]
        best = None
        for rec in recent:
            if best is None or rec[3] >= best[3]:
                best = rec
        return [dict(zip(FIELDS, best), name=row["name"], record_number=n)], [n, recent]

    return step


def height_alert_step(low: int = 175, high: int = 180, threshold: int = 10):
    """Out-of-range heights, else jumps of more than ``threshold`` from a positive previous height."""
    def step(row: dict, state):
        h = int(row["height"])
        alert = None
        if h < low or h > high:
            alert = NOT_STANDARD
        elif state is not None and state > 0 and abs(h - state) > threshold:
            alert = CHANGE_BIG
        out = [] if alert is None else [{"partition": row["partition"], "offset": row["offset"],
                                         "name": row["name"], "height": h, "alert": alert}]
        return out, h

    return step
