"""Hand-made cases with expected values worked out by hand.

All course names, prices and times below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwatch.config import MarketSettings
from slotwatch.functions import columns as C
from slotwatch.operators import availability as AV
from slotwatch.operators import benchmark_views as BV
from slotwatch.operators import daily_views as DV
from slotwatch.operators import history as H
from slotwatch.operators import lifecycle as L
from slotwatch.operators import quality as Q
from slotwatch.operators.canonical import alias_candidates, canonical_course_names, course_is
from slotwatch.plans import reports as R
from slotwatch.sources.dimensions import AliasMap
from slotwatch.sources.observations import OBSERVATION_SCHEMA

D = dt.date(2026, 3, 10)
T1, T2, T3 = (dt.datetime(2026, 3, 1, h) for h in (0, 1, 2))
SETTINGS = MarketSettings(service_start=dt.date(2026, 2, 3))
NO_ALIASES = AliasMap()
CHANNELS = ("brand", "golfnow", "teeoff", "supremegolf")


def obs(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def lifecycle_rows(course="x", channel="brand", price=50.0):
    seen = {"A": [T1, T2, T3], "B": [T1, T2], "C": [T2, T3], "D": [T2]}
    return [(course, channel, t, D, slot, price) for slot, ts in seen.items() for t in ts]


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_lifecycle_states_and_report(spark):
    df = obs(spark, lifecycle_rows())
    status = by_key(L.slot_lifecycle_status(df).collect(), "tee_time")
    assert {k[0]: v["lifecycle_status"] for k, v in status.items()} == {
        "A": "STILL_AVAILABLE",
        "B": "SOLD_OUT",
        "C": "ADDED_LATER",
        "D": "ADDED_AND_SOLD",
    }
    [row] = R.daily_market_report(df, NO_ALIASES, SETTINGS).collect()
    assert (row.total_slots, row.occupied_slots, row.occupancy_percent) == (4, 2, 50.0)
    assert row.avg_minutes_available == 60.0
    assert row.demand_pressure == "LOW_DEMAND"
    # a lone participant is its own max: highest, gap 0
    assert row.price_position_flag == "HIGHEST_IN_MARKET"
    assert row.price_gap_percent == 0.0


def test_single_scrape_all_available(spark):
    df = obs(spark, [("x", "brand", T1, D, "07:00", 10.0), ("x", "brand", T1, D, "07:10", 12.0)])
    [row] = R.daily_market_report(df, NO_ALIASES, SETTINGS).collect()
    assert (row.occupied_slots, row.occupancy_percent, row.avg_minutes_available) == (0, 0.0, 0.0)


@pytest.mark.parametrize("sold,pct,band", [(9, 90.0, "HIGH_DEMAND"), (6, 60.0, "MEDIUM_DEMAND"), (5, 50.0, "LOW_DEMAND")])
def test_demand_bands(spark, sold, pct, band):
    rows = [("x", "brand", T1, D, f"07:{i:02d}", 40.0) for i in range(10)]
    # the unsold slots are seen again at the later scrape
    rows += [("x", "brand", T2, D, f"07:{i:02d}", 40.0) for i in range(10 - sold)]
    [row] = R.daily_market_report(obs(spark, rows), NO_ALIASES, SETTINGS).collect()
    assert (row.occupancy_percent, row.demand_pressure) == (pct, band)


def test_market_position_and_gap(spark):
    rows = [(c, "brand", T1, D, "07:00", p) for c, p in [("a", 10.0), ("b", 20.0), ("c", 30.0)]]
    out = by_key(R.daily_market_report(obs(spark, rows), NO_ALIASES, SETTINGS).collect(), "course_name")
    assert out[("a",)].price_position_flag == "LOWEST_IN_MARKET"
    assert out[("b",)].price_position_flag == "MARKET_AVERAGE"
    assert out[("c",)].price_position_flag == "HIGHEST_IN_MARKET"
    assert [out[(c,)].price_gap_percent for c in "abc"] == [-50.0, 0.0, 50.0]
    assert (out[("a",)].market_min_price, out[("a",)].market_avg_price, out[("a",)].market_max_price) == (10.0, 20.0, 30.0)


def test_null_and_zero_prices(spark):
    rows = [("nullpriced", "brand", T1, D, "07:00", None), ("other", "brand", T1, D, "07:00", 30.0)]
    out = by_key(R.daily_market_report(obs(spark, rows), NO_ALIASES, SETTINGS).collect(), "course_name")
    r = out[("nullpriced",)]
    assert (r.average_price, r.price_gap_percent, r.revenue_efficiency_score) == (None, None, None)
    assert r.price_position_flag == "ABOVE_AVERAGE"
    assert r.total_slots == 1
    zero = [("z", "brand", T1, D, "07:00", 0.0), ("y", "golfnow", T1, D, "07:00", 0.0)]
    for r in R.daily_market_report(obs(spark, zero), NO_ALIASES, SETTINGS).collect():
        assert (r.price_gap_percent, r.revenue_efficiency_score) == (None, None)
        assert r.price_position_flag == "HIGHEST_IN_MARKET"


def test_null_keys(spark):
    rows = [
        (None, "brand", T1, D, "07:00", 10.0),
        ("x", "brand", T1, D, None, 10.0),
        ("x", "brand", T2, D, None, 14.0),
        ("x", "brand", T1, D, "07:10", 20.0),
    ]
    df = obs(spark, rows)
    report = R.daily_market_report(df, NO_ALIASES, SETTINGS).collect()
    assert [r.course_name for r in report] == ["x"]
    assert report[0].total_slots == 2  # the null tee time is one slot
    history = by_key(H.price_history(df, NO_ALIASES, D, D).collect(), "course_name")
    assert history[(None,)].avg_price == 10.0  # null course kept in the history


def test_rounding_half_away_from_zero(spark):
    vals = [(0.145, 2), (0.285, 2), (-0.145, 2), (2.5, 0), (-2.5, 0), (0.14999999999999997, 2)]
    df = spark.createDataFrame([(v, n) for v, n in vals], "v double, n int")
    got = [
        df.filter(F.col("n") == n).filter(F.col("v") == v).select(C.round_half_away("v", n)).first()[0]
        for v, n in vals
    ]
    assert got == [0.15, 0.29, -0.15, 3.0, -3.0, 0.15]


def test_minutes_truncate(spark):
    df = obs(
        spark,
        [
            ("x", "brand", dt.datetime(2026, 3, 1, 10, 0, 59), D, "07:00", 1.0),
            ("x", "brand", dt.datetime(2026, 3, 1, 10, 2, 0), D, "07:00", 1.0),
        ],
    )
    assert L.slot_lifecycle(df).first().minutes_available == 1


def test_current_price_latest_then_highest(spark):
    rows = [
        ("x", "brand", T1, D, "07:00", 30.0),
        ("x", "brand", T2, D, "07:00", 20.0),
        ("x", "brand", T2, D, "07:00", 25.0),  # same scrape, conflicting price
        ("x", "brand", T3, D, "07:00", None),
    ]
    assert L.slot_lifecycle_status(obs(spark, rows)).first().current_price == 25.0


def test_preferred_channel_modes(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = "course_name string, source_channel string, tee_date date, average_price double, price_gap_percent double"
    report = spark.createDataFrame(
        [
            ("x", "golfnow", d1, 10.0, 1.5),
            ("x", "brand", d1, 20.0, None),
            ("x", "teeoff", d2, None, 2.0),
            ("x", None, d2, 5.0, 3.0),
        ],
        schema,
    )
    for c in DV.PREFERRED_VALUE_COLUMNS:
        if c not in report.columns:
            report = report.withColumn(c, F.lit(None).cast("double"))

    def pick(mode):
        return {
            r.tee_date: (r.source_channel, r.average_price, r.price_gap_percent)
            for r in DV.preferred_channel(report, "brand", mode).collect()
        }

    assert pick("coalesce") == {d1: ("brand", 20.0, 1.5), d2: ("teeoff", 5.0, 3.0)}
    assert pick("row") == {d1: ("brand", 20.0, None), d2: (None, 5.0, 3.0)}


def test_channel_outside_list_is_never_listed(spark):
    rows = [("x", "phone", T1, D, "07:00", 10.0), ("x", "brand", T1, D, "08:00", 10.0), ("x", "brand", T2, D, "09:00", 10.0)]
    avail = AV.channel_availability(obs(spark, rows), CHANNELS, "brand")
    got = by_key(avail.collect(), "tee_time")
    phone = got[("07:00",)]
    assert [phone[f"{c}_availability_status"] for c in CHANNELS] == ["NEVER_LISTED"] * 4
    assert phone.overall_availability_status == "NOT_AVAILABLE_ANYWHERE"
    assert got[("08:00",)].overall_availability_status == "SOLD_OUT_EVERYWHERE"
    assert got[("09:00",)].overall_availability_status == "BRAND_ONLY"
    assert [got[(t,)].Row for t in ("07:00", "08:00", "09:00")] == [1, 2, 3]
    available = {r.tee_time for r in AV.slot_table(avail, CHANNELS, "available").collect()}
    occupied = {r.tee_time for r in AV.slot_table(avail, CHANNELS, "occupied").collect()}
    assert available == {"07:00", "09:00"} and occupied == {"08:00"}
    table = by_key(AV.slot_table(avail, CHANNELS, "all").collect(), "tee_time")
    assert table[("09:00",)].brand_price == "$10.00" and table[("09:00",)].golfnow_price == "-"


def test_rank_counts_ties_and_nulls(spark):
    bench = spark.createDataFrame(
        [(D, D, c, p) for c, p in [("a", 5.0), ("b", 5.0), ("c", 3.0), ("d", None)]],
        "as_of_date date, tee_date date, course_name string, avg_price double",
    )
    got = {r.course_name: (r.high_count, r.low_count, r.priced_dates) for r in BV.rank_counts_all_courses(bench).collect()}
    assert got == {"a": (1, 0, 1), "b": (1, 0, 1), "c": (0, 1, 1), "d": (0, 0, 0)}


def test_competitor_matrix_roster_rows(spark):
    roster = ("self_club", "r2", "r3", "r4", "r5", "r6", "r7")
    daily = spark.createDataFrame(
        [(D, D, "self_club", 100.0), (D, D, "r3", 90.0), (D, D, "outsider", 80.0)],
        "as_of_date date, tee_date date, course_name string, avg_price double",
    )
    rows = BV.competitor_matrix(daily, roster, "self_club").orderBy("row_order").collect()
    assert [r.course_name for r in rows] == list(roster)
    assert [r.row_order for r in rows] == list(range(1, 8))
    assert sum(r.avg_price is None for r in rows) == 5
    assert rows[0].date_label == "03/10"


def test_duplicates_and_quality(spark):
    rows = [
        ("x", "brand", T1, D, "07:00", 10.0),
        ("x", "brand", T1, D, "07:00", 10.0),  # exact copy
        ("x", "brand", T1, D, "08:00", 10.0),
        ("x", "brand", T1, D, "08:00", 11.0),  # conflicting price
        ("x", "brand", T1, D, "09:00", None),
        ("x", "brand", T1, D, "09:00", None),  # copy with null price
        (" X", "GolfNow", T1, D, "7:05", 0.0),
        ("y", None, dt.datetime(2026, 3, 11), D, "25:00", -1.0),
    ]
    dups = {r.tee_time: (r.copies, r.distinct_prices, r.kind) for r in Q.duplicate_sightings(obs(spark, rows)).collect()}
    assert dups == {"07:00": (2, 1, "EXACT"), "08:00": (2, 2, "CONFLICT"), "09:00": (2, 0, "EXACT")}
    checks = {r.check: (r.failing, r.total) for r in Q.data_quality_report(obs(spark, rows), CHANNELS).collect()}
    assert checks["repeated_rows"] == (2, 8)
    assert checks["null_price"] == (2, 8)
    assert checks["zero_price"][0] == 1 and checks["negative_price"][0] == 1
    assert checks["channel_outside_list"][0] == 1
    assert checks["tee_time_malformed"][0] == 2
    assert checks["course_name_untidy"][0] == 1
    assert checks["scrape_after_service"][0] == 1


def test_alias_map_and_candidates(spark):
    aliases = AliasMap(pairs=(("club_gc", "club"), ("old_name", "club"), ("club_x", "club_x")))
    assert aliases.spellings_of("club") == ["club_gc", "old_name", "club"]
    rows = [(n, "brand", T1, D, "07:00", 1.0) for n in ["club_gc", "club", " CLUB_GC", "club_x", None]]
    df = obs(spark, rows)
    assert df.filter(course_is(aliases, "club")).count() == 2
    names = {r.raw_name: (r.canonical_name, r.is_alias, r.sightings) for r in canonical_course_names(df, aliases).collect()}
    assert names["club_gc"] == ("club", True, 1)
    assert names[None] == (None, False, 1)
    alias_df = spark.createDataFrame(list(aliases.pairs), "raw_name string, canonical_name string")
    roster_df = spark.createDataFrame([("club", 1)], "course_name string, roster_order int")
    cands = {r.raw_name: (r.suggested_canonical, r.ambiguous) for r in alias_candidates(df, alias_df, roster_df).collect()}
    assert cands == {" CLUB_GC": ("club", False)}
