"""Listing histories, booking pace, clean sightings, standings, peers and gap stretches.

The expected rows come from plain Python over the same made-up sightings, or are
worked out by hand.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from slotwatch.operators import clean, intervals, peers
from slotwatch.session import scratch_path
from slotwatch.sources.dimensions import AliasMap
from slotwatch.sources.observations import OBSERVATION_SCHEMA
from tests.rowcompare import assert_same_rows

DAY = dt.date(2026, 3, 10)


def at(day, hour=1):
    return dt.datetime(2026, 3, day, hour)


def made_up_sightings(n=500, seed=5):
    pick = random.Random(seed)
    times = [at(d, h) for d in (1, 2, 4) for h in (1, 2, 3)] + [None]
    rows = [
        (
            pick.choice(["a", "b", None] if pick.random() < 0.1 else ["a", "b"]),
            pick.choice(["brand", "golfnow"]),
            pick.choice(times),
            pick.choice([DAY, dt.date(2026, 3, 3)]),
            pick.choice(["07:00", "07:10", "7:00", None]),
            pick.choice([50.0, 50.0, 60.0, None]),
        )
        for _ in range(n)
    ]
    return rows + rows[:20]


def by_series(rows):
    series = defaultdict(list)
    for course, channel, scraped, day, tee_time, price in rows:
        if None not in (course, channel, scraped, day):
            series[course, channel, day].append((scraped, tee_time, price))
    return series


def plain_intervals(rows):
    out = []
    for key, seen in by_series(rows).items():
        scrapes = sorted({s for s, _, _ in seen})
        for tee_time in {t for _, t, _ in seen}:
            listed = {}
            for s, t, p in seen:
                if t == tee_time:
                    listed[s] = max((x for x in (listed.get(s), p) if x is not None), default=None)
            runs = []
            for i, s in enumerate(scrapes):
                if s not in listed:
                    continue
                if runs and runs[-1][-1] == i - 1 and listed[scrapes[i - 1]] == listed[s]:
                    runs[-1].append(i)
                else:
                    runs.append([i])
            for run in runs:
                last = run[-1] + 1
                end = "OPEN" if last == len(scrapes) else "PRICE" if scrapes[last] in listed else "GONE"
                first = scrapes[run[0]]
                out.append((*key, tee_time, first, scrapes[run[-1]], listed[first], len(run), end))
    return out


def plain_pace(rows):
    out = []
    for key, seen in by_series(rows).items():
        before = 0
        for day in sorted({s.date() for s, _, _ in seen}):
            last = {}
            for s, t, _ in seen:
                if s.date() <= day:
                    last[t] = max(last.get(t, s), s)
            sold = sum(s < max(last.values()) for s in last.values())
            percent = int(10000 * sold / len(last) + 0.5) / 100
            out.append((*key, day, (key[2] - day).days, len(last), sold, percent, sold - before))
            before = sold
    return out


@pytest.fixture(scope="module")
def sightings(spark):
    rows = made_up_sightings()
    return rows, spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_listing_intervals_equal_plain_ones(sightings):
    rows, obs = sightings
    got = [tuple(r) for r in intervals.listing_intervals(obs).collect()]
    assert_same_rows(got, plain_intervals(rows))
    assert {r[-1] for r in got} == {"OPEN", "PRICE", "GONE"}


def test_a_returning_tee_time_has_two_intervals(spark):
    rows = [("a", "brand", at(1, h), DAY, "07:00", 50.0) for h in (1, 2, 4)]
    rows += [("a", "brand", at(1, h), DAY, "08:00", None) for h in (1, 2, 3, 4)]
    got = intervals.listing_intervals(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()
    own = sorted((r.valid_from, r.valid_to, r.scrapes, r.ended_by) for r in got if r.tee_time == "07:00")
    assert own == [(at(1, 1), at(1, 2), 2, "GONE"), (at(1, 4), at(1, 4), 1, "OPEN")]


def test_booking_pace_equals_a_plain_one(sightings):
    rows, obs = sightings
    got = [tuple(r) for r in intervals.booking_pace(obs).collect()]
    assert_same_rows(got, plain_pace(rows))


def test_tee_times_that_return_are_taken_back(spark):
    rows = [("a", "brand", at(1), DAY, "07:00", 1.0), ("a", "brand", at(1, 2), DAY, "08:00", 1.0)]
    rows += [("a", "brand", at(3), DAY, t, 1.0) for t in ("07:00", "08:00")]
    got = sorted(intervals.booking_pace(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect())
    assert [(r.slots_listed, r.slots_sold, r.newly_sold) for r in got] == [(2, 1, 1), (2, 0, -1)]


def test_clean_and_rejected_rows_account_for_every_sighting(spark):
    rows = [
        (" A_GC ", "Brand ", at(1), DAY, "7:05", 50.0),
        ("a", "brand", at(1), DAY, "07:05\t", 55.0),
        ("a", "brand", at(1), DAY, "07:05", None),
        ("a", "phone", at(1), DAY, "23:59", 0.0),
        ("a", "brand", at(1), DAY, "24:00", 1.0),
        ("a", "brand", at(1), DAY, "7:5", 1.0),
        (" ", "brand", at(1), DAY, "07:00", 1.0),
        ("a", None, at(1), DAY, "07:00", 1.0),
        ("a", None, at(1), DAY, "07:00", 1.0),
        ("a", "brand", None, DAY, "07:00", 1.0),
        ("a", "brand", at(1), None, "07:00", 1.0),
        ("a", "brand", at(1), DAY, "", 1.0),
    ]
    obs = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    root = scratch_path(spark, "clean-test")
    got = clean.store_clean_sightings(obs, AliasMap(pairs=(("a_gc", "a"),)), f"{root}/kept", f"{root}/rejected")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "brand", DAY, "07:05", at(1), 55.0, 3),
        ("a", "phone", DAY, "23:59", at(1), 0.0, 1),
    ]
    rejected = [tuple(r) for r in spark.read.parquet(f"{root}/rejected").collect()]
    assert Counter(r[:-1] for r in rejected) == Counter(rows[4:])
    assert Counter(r[-1] for r in rejected) == {
        "tee_time is no time of day": 2,
        "course_name is missing": 1,
        "source_channel is missing": 2,
        "scrape_timestamp is missing": 1,
        "tee_date is missing": 1,
        "tee_time is missing": 1,
    }


def test_standings_skip_shared_ranks_and_missing_days(spark):
    day = lambda d: dt.date(2026, 3, d)
    rows = [("ALL", day(5), DAY, c, p) for c, p in (("a", 50.0), ("b", 50.0), ("c", 40.0), ("d", None))]
    rows += [("ALL", day(2), DAY, "a", 45.0), ("ALL", day(3), DAY, "a", None), ("brand", day(4), DAY, "a", 1.0)]
    bench = spark.createDataFrame(rows, "channel_choice string, as_of_date date, tee_date date, course_name string, avg_price double")
    got = {(r.channel_choice, r.as_of_date.day, r.course_name): tuple(r)[5:] for r in peers.benchmark_standings(bench).collect()}
    assert got == {
        ("ALL", 5, "a"): (1, 2, 3, day(2), 5.0),
        ("ALL", 5, "b"): (1, 2, 3, None, None),
        ("ALL", 5, "c"): (3, 1, 3, None, None),
        ("ALL", 5, "d"): (None, None, 3, None, None),
        ("ALL", 2, "a"): (1, 1, 1, None, None),
        ("ALL", 3, "a"): (None, None, 0, day(2), None),
        ("brand", 4, "a"): (1, 1, 1, None, None),
    }


@pytest.mark.parametrize("courses, prices", [(60, 9), (40, 4000), (4, 3)])
def test_peers_equal_those_of_all_pairs(spark, courses, prices):
    pick = random.Random(courses)
    price = {f"c{i:02}": pick.randrange(prices) / 100 + 40 for i in range(courses)}
    rows = [(c, p) for c, p in price.items()] + [("none", None)]
    got = peers.peer_courses(spark.createDataFrame(rows, "course_name string, average_price double"))
    expected = []
    for own, p in price.items():
        others = sorted((abs(round(100 * q) - round(100 * p)), c) for c, q in price.items() if c != own)
        expected += [(own, k, c, p, price[c], away / 100) for k, (away, c) in enumerate(others[:6], start=1)]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_a_missing_date_ends_a_stretch(spark):
    gaps = {1: -2.0, 2: -1.0, 4: -3.0, 5: None, 6: 1.005, 7: -1.0}
    flags = {1: "LOWEST_IN_MARKET", 2: "BELOW_AVERAGE", 4: None, 5: "ABOVE_AVERAGE", 6: "HIGHEST_IN_MARKET", 7: "MARKET_AVERAGE"}
    rows = [("a", dt.date(2026, 3, d), g, flags[d]) for d, g in gaps.items()]
    schema = "course_name string, tee_date date, price_gap_percent double, price_position_flag string"
    got = peers.price_gap_stretches(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.first_date.day, r.last_date.day, r.gap_class, r.days, r.avg_gap_percent, r.worst_severity) for r in got) == [
        (1, 2, "good", 2, -1.5, 2),
        (4, 4, "good", 1, -3.0, 0),
        (5, 6, "high", 2, 1.01, 5),
        (7, 7, "good", 1, -1.0, 3),
    ]
