"""Sessions and funnels over small tables made up for the test, and a very active user."""

from datetime import datetime, timedelta

from rowsmith.plans.events import funnel, sessions

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = datetime(2024, 1, 31, 23, 0)


def table(spark, rows):
    return spark.createDataFrame([(i, START + timedelta(minutes=m), u, k) for i, m, u, k in rows], SCHEMA)


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_sessions_end_after_exactly_thirty_minutes(spark):
    rows = [(1, 0, 7, "view"), (2, 29.9, 7, None), (3, 59.9, 7, "x"), (3, 59.9, 7, "x"), (4, 59.9, 7, "y"), (4, 70, 7, "y"), (5, 0, 8, "view"), (6, 5, None, "view")]
    missing = spark.createDataFrame([(9, None, 7, "view")], SCHEMA)
    got = sorted(tuple(r) for r in sessions(table(spark, rows).union(missing)).collect())
    assert got == [(7, at(0), at(29.9), 2), (7, at(59.9), at(70), 2), (8, at(0), at(0), 1)]


def test_a_session_runs_on_over_many_days(spark):
    rows = [(i, i * 20, 7, "view") for i in range(1000)] + [(i, 20_040 + i * 0.001, 7, "view") for i in range(5000, 9000)]
    got = sorted(tuple(r) for r in sessions(table(spark, rows)).collect())
    assert got == [(7, at(0), at(999 * 20), 1000), (7, at(20_045), at(20_040 + 8999 * 0.001), 4000)]


def test_funnel_steps_follow_the_same_view(spark):
    week, day = 7 * 24 * 60, 24 * 60
    rows = [
        (1, 0, 1, "view"), (2, week, 1, "click"), (3, week, 1, "purchase"),  # the purchase isn't later than the click
        (4, 0, 2, "view"), (5, 10, 2, "click"), (6, week + 1, 2, "purchase"),  # too late for the first view
        (7, 2 * day, 2, "view"), (8, 3 * day, 2, "click"),  # the purchase counts for this one
        (9, 0, 3, "view"), (10, 0, 3, "click"), (11, 5, 3, "purchase"), (12, 6, 3, "Click"),
        (13, 0, 4, "view"), (14, 1, 4, "click"), (15, 2, 4, "purchase"), (15, 2, 4, "purchase"), (16, 3, 4, "view"),
    ]
    got = sorted(tuple(r) for r in funnel(table(spark, rows)).collect())
    assert [(str(d), *n) for d, *n in got] == [("2024-01-31", 4, 3, 1), ("2024-02-02", 1, 1, 1)]
