"""Benchmark, price-change and sell-out rules on rows worked out by hand.

All course names, prices and times are made up for the tests.
"""

import datetime as dt

from slotwatch.models.sellout import slot_examples
from slotwatch.operators import benchmark_views as BV
from slotwatch.operators.canonical import canonicalize
from slotwatch.operators.quality import data_quality_report
from slotwatch.plans import reports as R
from slotwatch.sources.dimensions import AliasMap, alias_map_from
from slotwatch.sources.observations import OBSERVATION_SCHEMA

DAY = dt.date(2026, 2, 20)


def at(day, hour):
    return dt.datetime(2026, 2, day, hour)


def obs(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def benchmark(spark):
    """On the 10th 7:00 sells between two scrapes; on the 11th 7:10 does."""
    rows = [
        ("own", "brand", at(10, 1), DAY, "07:00", 40.0),
        ("own", "brand", at(10, 1), DAY, "07:10", 60.0),
        ("own", "brand", at(10, 2), DAY, "07:10", 60.0),
        ("own", "brand", at(11, 1), DAY, "07:10", 80.0),
        ("own", "brand", at(11, 1), DAY, "07:20", 80.0),
        ("own", "brand", at(11, 2), DAY, "07:20", 80.0),
        ("rival", "golfnow", at(10, 1), DAY, "08:00", 30.0),
        ("rival", "golfnow", at(11, 1), DAY, "08:00", 90.0),
    ]
    return R.benchmark_report_by_channel(obs(spark, rows), AliasMap())


def test_each_snapshot_day_is_judged_by_its_own_scrapes(spark):
    rows = {(r.channel_choice, r.as_of_date.day, r.course_name): r for r in benchmark(spark).collect()}
    first, second = rows["ALL", 10, "own"], rows["ALL", 11, "own"]
    assert (first.avg_price, first.occ_percent) == (50.0, 50.0)
    assert (second.avg_price, second.occ_percent) == (80.0, 50.0)
    assert (first.market_avg, first.market_min, first.market_max) == (40.0, 30.0, 50.0)
    assert (second.market_avg, second.market_min, second.market_max) == (85.0, 80.0, 90.0)
    assert ("brand", 10, "rival") not in rows
    assert rows["brand", 10, "own"].market_avg == 50.0


def test_price_trend_follows_snapshot_days(spark):
    report = benchmark(spark).filter("channel_choice = 'ALL'").drop("channel_choice")
    own = BV.benchmark_cells(report, "own").collect()
    assert len(own) == 2


def test_later_scrapes_leave_earlier_features_alone(spark):
    rows = [
        ("a", "brand", at(1, 1), DAY, "07:00", None),
        ("a", "brand", at(1, 1), DAY, "07:10", 50.0),
        ("a", "brand", at(1, 2), DAY, "07:20", 100.0),
    ]
    later = [("a", "brand", at(1, 3), DAY, s, 80.0) for s in ("07:00", "07:10", "07:30")]
    features = ["tee_time", "price_ratio", "price_missing", "log_first_price", "lead_days"]
    before = slot_examples(obs(spark, rows), None).select(features).collect()
    after = slot_examples(obs(spark, rows + later), None).select(features).filter("tee_time <> '07:30'").collect()
    assert sorted(before) == sorted(after)
    ratios = {r.tee_time: r.price_ratio for r in before}
    assert ratios == {"07:00": 1.0, "07:10": 1.0, "07:20": 2.0}


def test_names_with_any_white_space_at_an_end_are_untidy(spark):
    rows = [(name, "brand", at(1, 1), DAY, "07:00", 1.0) for name in ("a\u00a0", "\u2003a", "a b", "A")]
    checks = {r["check"]: r.failing for r in data_quality_report(obs(spark, rows), ("brand",)).collect()}
    assert checks["course_name_untidy"] == 3


def test_many_aliases_are_joined(spark):
    many = spark.range(20_000).selectExpr("concat('raw', id) as raw_name", "concat('course', id % 7) as canonical_name")
    rows = obs(spark, [(n, "brand", at(1, 1), DAY, "07:00", 1.0) for n in ("raw19999", "other", None)])
    named = canonicalize(rows, alias_map_from(many)).collect()
    assert {r.course_name for r in named} == {"course0", "other", None}
