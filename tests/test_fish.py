"""Fish visits and arrival dates against a plain replay of the detections."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tidepool.operators.fish import fish_visits, run_timing

START = dt.datetime(2024, 12, 30, 22, 0)
DAY = dt.timedelta(hours=24)
DETECTIONS = "tag string, detected_at timestamp, site string, reader string, antenna int, fetched_at timestamp"
READINGS = "site string, read_at timestamp, water_temperature double, water_level double, conductivity double, fetched_at timestamp"


def _detections():
    # Made-up detections: equal times at two sites, gaps of a day and just over, tags in both cases, the test tag.
    rng, rows = random.Random(2), []
    for tag in ("3DD.003E550755", "3dd.003e550755", "3DD.00000000FF", "3DD.000000A1B2", "NO READ", None):
        at = START
        for _ in range(60):
            at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=7), dt.timedelta(hours=5), DAY, DAY + dt.timedelta(microseconds=1)])
            rows.append((tag, at, rng.choice(["elv", "foss", "vik"]), "r1", 1, at + dt.timedelta(hours=rng.randint(1, 5))))
    return rows + rows[:5]


def _fish(rows):
    first = {}
    for tag, at, site, reader, antenna, fetched in sorted((r for r in rows if r[0]), key=lambda r: (r[5], r[2])):
        first.setdefault((tag, at), site)
    names = {"003E550755": "989.001045759829", "00000000FF": "989.000000000255"}
    by_fish = defaultdict(list)
    for (tag, at), site in first.items():
        if tag[4:].upper() in names:
            by_fish[names[tag[4:].upper()]].append((at, site))
    return {fish: sorted(seen) for fish, seen in by_fish.items()}


def test_visits_equal_a_replay(spark):
    rows, rng = _detections(), random.Random(6)
    readings = [(site, START + dt.timedelta(hours=h), rng.choice([None, 4.0, 5.5, 6.0]), None, None, START + dt.timedelta(days=rng.randint(50, 52)))
                for site in ("elv", "foss") for h in range(0, 1400, 9) for _ in range(2)]
    want = []
    for fish, seen in _fish(rows).items():
        visits = []
        for at, site in seen:
            if visits and visits[-1][0] == site and at - visits[-1][2] <= DAY:
                visits[-1][2:4] = at, visits[-1][3] + 1
            else:
                visits.append([site, at, at, 1, visits[-1][0] if visits else None])
        for site, arrived, left, n, previous in visits:
            known = [(r[1], r[5], r[2]) for r in readings if r[0] == site and r[2] is not None and arrived - DAY <= r[1] <= arrived]
            want.append((fish, site, arrived, left, n, previous, max(known)[2] if known else None))
    got = fish_visits(spark.createDataFrame(rows, DETECTIONS), spark.createDataFrame(readings, READINGS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert any(w[5] == w[1] for w in want) and any(w[6] is None for w in want)


def test_arrival_dates_of_ten_fish(spark):
    rows = [(f"3DD.{n:010X}", START + dt.timedelta(days=3 + n + again), "elv", "r1", 1, START) for n in range(1, 11) for again in (0, 40)]
    got = run_timing(spark.createDataFrame(rows, DETECTIONS)).collect()
    day = (START + dt.timedelta(days=3)).date()
    assert [tuple(r) for r in got] == [("elv", 2025, 10, *(day + dt.timedelta(days=n) for n in (1, 5, 9)))]
