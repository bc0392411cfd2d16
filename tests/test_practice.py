"""Sittings and the prediction of lapses, on sessions made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.lapses import active_days, predict_lapsing_users
from recitalytics.operators.sittings import practice_sittings

from tests.rows import T, raw_rows


def _sittings(spark, sessions):
    rows = raw_rows(spark, [(str(i), user, mantra, "1", minutes, start) for i, (user, mantra, minutes, start) in enumerate(sessions)])
    found = practice_sittings(cleanse(rows)).orderBy("user_id", "sitting_start").collect()
    return [tuple(r) for r in found]


def test_sessions_in_a_row_or_at_once_are_one_sitting(spark):
    night = T(2024, 3, 1, 23, 30)
    assert _sittings(spark, [
        ("u", "a", 20.0, night), ("u", "b", 20.0, T(2024, 3, 1, 23, 40)),      # overlap by ten minutes
        ("u", "a", None, T(2024, 3, 2, 0, 30)),                                # exactly 30 minutes after the end
        ("u", "a", -1.0, T(2024, 3, 2, 1, 0, 0, 1)),                           # a microsecond too late
        ("v", "a", 3000.0, night), ("v", "A", 5.0, T(2024, 3, 3, 12)), ("v", "A", 5.0, T(2024, 3, 3, 12)),
    ]) == [
        ("u", night, T(2024, 3, 2, 0, 30), 3, 2, 30.0),
        ("u", T(2024, 3, 2, 1, 0, 0, 1), T(2024, 3, 2, 1, 0, 0, 1), 1, 1, 0.0),
        ("v", night, T(2024, 3, 4, 1, 30), 3, 2, 3000.0),
    ]


def test_sittings_equal_a_plain_walk_over_each_users_sessions(spark):
    draw = random.Random(4)
    sessions = [
        (f"u{draw.randrange(4)}", draw.choice("abc"), draw.choice([None, 0.0, 5.0, 45.0, 200.0]),
         T(2024, 3, 1) + dt.timedelta(minutes=draw.randrange(9000)))
        for _ in range(400)
    ]
    expected = []
    for user, mantra, minutes, start in sorted(sessions, key=lambda s: (s[0], s[3])):
        end = start + dt.timedelta(minutes=minutes or 0)
        last = expected[-1] if expected and expected[-1][0] == user else None
        if last is None or start > last[2] + dt.timedelta(minutes=30):
            expected.append([user, start, end, 1, {mantra}, minutes or 0.0])
        else:
            last[5] += max((end - max(start, last[2])).total_seconds() / 60, 0)
            last[2], last[3] = max(last[2], end), last[3] + 1
            last[4].add(mantra)
    assert _sittings(spark, sessions) == [(u, s, e, n, len(m), p) for u, s, e, n, m, p in expected]


AS_OF = dt.date(2024, 6, 1)


def _practice(users=1200):
    """Users who practise with a chance of their own each day, from March on; rows land the next night."""
    draw = random.Random(8)
    rows = []
    for u in range(users):
        chance = draw.choice([0.01, 0.05, 0.3])
        for d in range(110):
            if draw.random() < chance:
                start = T(2024, 3, 1, 8) + dt.timedelta(days=d)
                rows.append((f"{u}-{d}", f"u{u}", "a", "1", 1.0, start, start + dt.timedelta(hours=18), 1))
    return rows


def test_lapses_are_foreseen_from_earlier_practice_alone(spark):
    rows = _practice()
    found = {r.user_id: r for r in predict_lapsing_users(active_days(raw_rows(spark, rows)), AS_OF).collect()}
    known = {r[1] for r in rows if r[6].date() < AS_OF}
    back = {r[1] for r in rows if 0 <= (r[5].date() - AS_OF).days < 14}
    assert set(found) == known and all(r.lapsed == (u not in back) for u, r in found.items())
    share = sum(r.lapsed for r in found.values()) / len(found)
    error = sum((r.lapse_probability - r.lapsed) ** 2 for r in found.values()) / len(found)
    assert error < 0.7 * share * (1 - share)  # each user's true chance would leave a little over half

    late = [("late", "u1", "a", "1", 1.0, T(2024, 5, 30), T(2024, 6, 1), 2), ("x", "new", "a", "1", 1.0, T(2024, 6, 3), T(2024, 6, 4), 2)]
    others = raw_rows(spark, [r for r in rows if r[6].date() < AS_OF] + late)
    again = {r.user_id: r.lapse_probability for r in predict_lapsing_users(active_days(others), AS_OF).collect()}
    assert again == {u: r.lapse_probability for u, r in found.items()}


def test_no_history_to_learn_from(spark):
    first = active_days(raw_rows(spark, [("1", "u", "a", "1", 1.0, T(2024, 5, 31), T(2024, 5, 31, 9), 1)]))
    (row,) = predict_lapsing_users(first, AS_OF).collect()
    assert 0 < row.lapse_probability < 1 and row.lapsed
    assert predict_lapsing_users(first.where(F.lit(False)), AS_OF).count() == 0
