"""Small raw-log frames built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from recitalytics.schemas import RAW_LOG

T = dt.datetime


def raw_rows(spark, rows):
    """Raw-log frame from tuples ``(id, user, mantra, count, minutes, ts[, extracted_at, load_id, created_at, updated_at, notes])``."""
    full = []
    for r in rows:
        rid, user, mantra, count, minutes, ts = r[:6]
        extracted = r[6] if len(r) > 6 else T(2024, 3, 10, 2)
        load = r[7] if len(r) > 7 else 20240310
        created = r[8] if len(r) > 8 else ts
        updated = r[9] if len(r) > 9 else ts
        notes = r[10] if len(r) > 10 else None
        full.append((rid, user, mantra, count, minutes, ts, notes, created, updated, extracted, load))
    return spark.createDataFrame(full, RAW_LOG)


# Edge rows of a five-day window, 2024-03-01 .. 2024-03-05.
EDGE_ROWS = [
    ("1", "1", "a", "10", 2.5, T(2024, 3, 1, 0, 0, 0)),
    ("2", "1", "a", "5", None, T(2024, 3, 1, 23, 59, 59, 999999)),
    ("3", "1", "a", None, 7.4, T(2024, 3, 3, 12, 0, 0)),
    ("4", "1", "a", "1", 10.0, T(2024, 3, 5, 0, 0, 0)),
    ("5", "1", "a", "2", 20.0, T(2024, 3, 5, 8, 0, 0)),
    ("6", "2", "b", "0", None, T(2024, 3, 2, 9, 0, 0)),
    (None, "2", "b", "9", 9.0, T(2024, 3, 2, 10, 0, 0)),
    ("8", "2", "b", "9", 9.0, None),
    ("9", "2", "b", "9", 9.0, T(2024, 2, 29, 23, 59, 59)),
    ("10", "2", "b", "9", 9.0, T(2024, 3, 6, 0, 0, 0)),
]

WINDOW = (dt.date(2024, 3, 1), dt.date(2024, 3, 5))
NOW = "2024-03-06 03:00:00"
