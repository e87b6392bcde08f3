"""Every report over one small set of made-up tables, with rows worked out by hand.

On March 10 "own" is listed on its own site at 1:00 with two tee times, at 5:00
with one. "third" has no price. On March 12 "own" stands alone, on another channel.
"""

import datetime as dt

import pytest

from slotwatch.config import MarketSettings
from slotwatch.functions import columns as C
from slotwatch.plans import jobs
from slotwatch.session import scratch_path
from slotwatch.sources.observations import OBSERVATION_SCHEMA
from tests.rowcompare import assert_same_rows

D10, D11, D12 = (dt.date(2026, 3, d) for d in (10, 11, 12))
ASOF = dt.date(2026, 3, 1)
SETTINGS = MarketSettings(
    service_start=dt.date(2026, 3, 1),
    monitored_course="own",
    as_of_range=(ASOF, dt.date(2026, 3, 9)),
    benchmark_service_range=(D10, D11),
    history_range=(D10, D11),
)


def at(hour):
    return dt.datetime(2026, 3, 1, hour)


SIGHTINGS = [
    ("own_gc", "brand", at(1), D10, "07:00", 100.0),
    ("own", "brand", at(1), D10, "08:00", 80.0),
    ("own", "brand", at(5), D10, "08:00", 60.0),
    ("rival", "golfnow", at(1), D10, "07:00", 120.0),
    ("third", "teeoff", at(1), D10, "07:00", None),
    ("own", "brand", at(1), D11, "07:00", 50.0),
    ("own", "golfnow", at(2), D11, "07:00", 40.0),
    ("rival", "golfnow", at(1), D11, "07:00", 60.0),
    ("own", "golfnow", at(1), D12, "9:00", 90.0),
]


@pytest.fixture(scope="module")
def run(spark):
    root = scratch_path(spark, "worked-example")
    tables = {
        "tee_sightings": (SIGHTINGS, OBSERVATION_SCHEMA),
        "course_aliases": ([("own_gc", "own")], "raw_name string, canonical_name string"),
        "course_roster": ([("rival", 1), ("own", 2), ("absent", 3)], "course_name string, roster_order int"),
        "sales_channels": (
            [("brand", 1, True), ("golfnow", 2, False), ("teeoff", 3, False)],
            "channel string, channel_order int, is_preferred boolean",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    def rows_of(job, *columns):
        found = getattr(jobs, job)(spark, root, SETTINGS)
        return sorted((tuple(r) for r in found.select(*(columns or found.columns)).collect()), key=str)

    return rows_of


EXPECTED = {
    "daily_market_report": [
        ("own", "brand", D10, 2, 1, 50.0, 120.0, 85.0, 60.0, 100.0, 85.0, 102.5, 120.0, -17.07, "LOWEST_IN_MARKET", "LOW_DEMAND", 0.5882),
        ("own", "brand", D11, 1, 0, 0.0, 0.0, 50.0, 50.0, 50.0, 40.0, 50.0, 60.0, 0.0, "MARKET_AVERAGE", "LOW_DEMAND", 0.0),
        ("own", "golfnow", D11, 1, 0, 0.0, 0.0, 40.0, 40.0, 40.0, 40.0, 50.0, 60.0, -20.0, "LOWEST_IN_MARKET", "LOW_DEMAND", 0.0),
        ("own", "golfnow", D12, 1, 0, 0.0, 0.0, 90.0, 90.0, 90.0, 90.0, 90.0, 90.0, 0.0, "HIGHEST_IN_MARKET", "LOW_DEMAND", 0.0),
        ("rival", "golfnow", D10, 1, 0, 0.0, 0.0, 120.0, 120.0, 120.0, 85.0, 102.5, 120.0, 17.07, "HIGHEST_IN_MARKET", "LOW_DEMAND", 0.0),
        ("rival", "golfnow", D11, 1, 0, 0.0, 0.0, 60.0, 60.0, 60.0, 40.0, 50.0, 60.0, 20.0, "HIGHEST_IN_MARKET", "LOW_DEMAND", 0.0),
        ("third", "teeoff", D10, 1, 0, 0.0, 0.0, None, None, None, 85.0, 102.5, 120.0, None, "ABOVE_AVERAGE", "LOW_DEMAND", None),
    ],
    "market_summary": [
        (D10, 85.0, 102.5, 120.0, 2),
        (D11, 40.0, 50.0, 60.0, 3),
        (D12, 90.0, 90.0, 90.0, 1),
    ],
    "price_history": [
        ("own", D10, 80.0),
        ("own", D11, 45.0),
        ("rival", D10, 120.0),
        ("rival", D11, 60.0),
        ("third", D10, None),
    ],
    "history_long": [
        ("own", D10, 80.0, "self", "Tuesday Mar 10"),
        ("own", D11, 45.0, "self", "Wednesday Mar 11"),
        ("rival", D10, 120.0, "rival", "Tuesday Mar 10"),
        ("rival", D11, 60.0, "rival", "Wednesday Mar 11"),
    ],
    "history_wide": [
        (D10, "Tuesday Mar 10", 80.0, None, 120.0),
        (D11, "Wednesday Mar 11", 45.0, None, 60.0),
    ],
    "history_with_tooltip": [
        ("own", D10, 80.0, "self", "Tuesday Mar 10", 80.0, None, 120.0),
        ("own", D11, 45.0, "self", "Wednesday Mar 11", 45.0, None, 60.0),
        ("rival", D10, 120.0, "rival", "Tuesday Mar 10", 80.0, None, 120.0),
        ("rival", D11, 60.0, "rival", "Wednesday Mar 11", 45.0, None, 60.0),
    ],
    "month_summary": [
        ("own", "brand", ASOF, 2, 25.0, 67.5, 0, 1, 0),
        ("own", "golfnow", ASOF, 2, 0.0, 65.0, 1, 1, 0),
        ("rival", "golfnow", ASOF, 2, 0.0, 90.0, 2, 0, 0),
        ("third", "teeoff", ASOF, 1, 0.0, None, 0, 0, 0),
    ],
    "weekday_demand_profile": [
        ("own", 2, 1, 1, 50.0, 85.0),
        ("own", 3, 1, 2, 0.0, 45.0),
        ("own", 4, 1, 1, 0.0, 90.0),
        ("rival", 2, 1, 1, 0.0, 120.0),
        ("rival", 3, 1, 1, 0.0, 60.0),
        ("third", 2, 1, 1, 0.0, None),
    ],
    "occupancy_by_tee_hour": [
        ("own", 7, 3, 1, 33.33),
        ("own", 8, 1, 0, 0.0),
        ("own", 9, 1, 0, 0.0),
        ("rival", 7, 2, 0, 0.0),
        ("third", 7, 1, 0, 0.0),
    ],
    "day_detail": [
        ("own", D10, 85.0, -17.07, 50.0, 85.0, 102.5, 120.0, "good", "UNDERPRICED", 17.07),
        ("own", D11, 50.0, 0.0, 0.0, 40.0, 50.0, 60.0, "high", "COMPETITIVE", 0.0),
        ("own", D12, 90.0, 0.0, 0.0, 90.0, 90.0, 90.0, "high", "COMPETITIVE", 0.0),
        ("rival", D10, 120.0, 17.07, 0.0, 85.0, 102.5, 120.0, "high", "REDUCE_PRICE", 17.07),
        ("rival", D11, 60.0, 20.0, 0.0, 40.0, 50.0, 60.0, "high", "REDUCE_PRICE", 20.0),
        ("third", D10, None, None, 0.0, 85.0, 102.5, 120.0, "high", "REDUCE_PRICE", None),
    ],
    "day_bands": [
        ("own", "brand", D10, 0.7, "fast", "good"),
        ("own", "brand", D11, 0.4, "hot", "high"),
        ("own", "golfnow", D11, 0.4, "hot", "good"),
        ("own", "golfnow", D12, 0.4, "hot", "high"),
        ("rival", "golfnow", D10, 0.4, "hot", "high"),
        ("rival", "golfnow", D11, 0.4, "hot", "high"),
        ("third", "teeoff", D10, 0.4, "hot", "high"),
    ],
    "day_kpis": [
        ("own", D10, "brand", 85.0, 2, 1, 1),
        ("own", D11, "brand", 50.0, 1, 0, 1),
        ("own", D12, "golfnow", 90.0, 1, 0, 1),
        ("rival", D10, "golfnow", 120.0, 1, 0, 1),
        ("rival", D11, "golfnow", 60.0, 1, 0, 1),
        ("third", D10, "teeoff", None, 1, 0, 1),
    ],
    "competitor_table": [
        (D10, "rival", "golfnow", 120.0, 0.0, "HIGHEST_IN_MARKET"),
        (D10, "third", "teeoff", None, 0.0, "ABOVE_AVERAGE"),
        (D11, "rival", "golfnow", 60.0, 0.0, "HIGHEST_IN_MARKET"),
    ],
    "channel_price_spread": [
        ("own", D11, "07:00", 50.0, 40.0, "golfnow", 10.0, 25.0, False),
    ],
    "rate_parity_daily": [
        ("own", D11, 1, 0, 0.0, 10.0, 25.0),
    ],
    "filter_options": [
        ("as_of_date", "2026-03-01", 1),
        ("course", "own", 1),
        ("course", "rival", 2),
        ("course", "third", 3),
        ("tee_date", "2026-03-10", 1),
        ("tee_date", "2026-03-11", 2),
    ],
    "price_trend": [
        (ASOF, D10, 85.0, 85.0, 103.0, 120.0),
        (ASOF, D11, 45.0, 45.0, 53.0, 60.0),
    ],
    "benchmark_cells": [
        (ASOF, D10, 85.0, 103.0, "good"),
        (ASOF, D11, 45.0, 53.0, "good"),
    ],
    "competitor_matrix": [
        (ASOF, "absent", D10, None, 3, "03/10"),
        (ASOF, "absent", D11, None, 3, "03/11"),
        (ASOF, "own", D10, 85.0, 1, "03/10"),
        (ASOF, "own", D11, 45.0, 1, "03/11"),
        (ASOF, "rival", D10, 120.0, 2, "03/10"),
        (ASOF, "rival", D11, 60.0, 2, "03/11"),
    ],
    "benchmark_report_brand": [
        (ASOF, D10, "own", 85.0, 50.0, 85.0, 85.0, 85.0),
        (ASOF, D11, "own", 50.0, 0.0, 50.0, 50.0, 50.0),
    ],
    "day_bounds": [
        ("own", "brand", D10, at(1), at(5), 2, 2),
        ("own", "brand", D11, at(1), at(1), 1, 1),
        ("own", "golfnow", D11, at(2), at(2), 1, 1),
        ("own", "golfnow", D12, at(1), at(1), 1, 1),
        ("rival", "golfnow", D10, at(1), at(1), 1, 1),
        ("rival", "golfnow", D11, at(1), at(1), 1, 1),
        ("third", "teeoff", D10, at(1), at(1), 1, 1),
    ],
    "slot_lifecycle": [
        ("own", "brand", D10, "07:00", at(1), at(1), 1, 100.0, 100.0, 100.0, 0),
        ("own", "brand", D10, "08:00", at(1), at(5), 2, 70.0, 60.0, 80.0, 240),
        ("own", "brand", D11, "07:00", at(1), at(1), 1, 50.0, 50.0, 50.0, 0),
        ("own", "golfnow", D11, "07:00", at(2), at(2), 1, 40.0, 40.0, 40.0, 0),
        ("own", "golfnow", D12, "9:00", at(1), at(1), 1, 90.0, 90.0, 90.0, 0),
        ("rival", "golfnow", D10, "07:00", at(1), at(1), 1, 120.0, 120.0, 120.0, 0),
        ("rival", "golfnow", D11, "07:00", at(1), at(1), 1, 60.0, 60.0, 60.0, 0),
        ("third", "teeoff", D10, "07:00", at(1), at(1), 1, None, None, None, 0),
    ],
    "scrape_coverage": [
        ("own", "brand", ASOF, 2, 2, 4, at(1), at(5)),
        ("own", "golfnow", ASOF, 2, 2, 2, at(1), at(2)),
        ("rival", "golfnow", ASOF, 1, 2, 2, at(1), at(1)),
        ("third", "teeoff", ASOF, 1, 1, 1, at(1), at(1)),
    ],
    "lead_time_price_curve": [
        ("own", "brand", 10, 1, 50.0, 50.0, 50.0),
        ("own", "brand", 9, 3, 80.0, 60.0, 100.0),
        ("own", "golfnow", 10, 1, 40.0, 40.0, 40.0),
        ("own", "golfnow", 11, 1, 90.0, 90.0, 90.0),
        ("rival", "golfnow", 10, 1, 60.0, 60.0, 60.0),
        ("rival", "golfnow", 9, 1, 120.0, 120.0, 120.0),
    ],
    "channel_first_listing": [
        ("own", D10, "07:00", "brand", at(1), 1, None),
        ("own", D10, "08:00", "brand", at(1), 1, None),
        ("own", D11, "07:00", "brand", at(1), 2, 60),
        ("own", D12, "9:00", "golfnow", at(1), 1, None),
        ("rival", D10, "07:00", "golfnow", at(1), 1, None),
        ("rival", D11, "07:00", "golfnow", at(1), 1, None),
        ("third", D10, "07:00", "teeoff", at(1), 1, None),
    ],
    "sellout_by_price_band": [
        ("own", "97_103", 3, 0, 0.0),
        ("own", "above_110", 1, 1, 100.0),
        ("own", "below_90", 1, 0, 0.0),
        ("rival", "97_103", 2, 0, 0.0),
        ("third", "unknown", 1, 0, 0.0),
    ],
    "monthly_bulletin": [
        ("own", "March 2026", "Own", ["March 10, 2026: $85, -17.1%, 50%, LOWEST_IN_MARKET", "March 11, 2026: $50, +0.0%, 0%, MARKET_AVERAGE", "March 12, 2026: $90, +0.0%, 0%, HIGHEST_IN_MARKET"]),
        ("rival", "March 2026", "Rival", ["March 10, 2026: $120, +17.1%, 0%, HIGHEST_IN_MARKET", "March 11, 2026: $60, +20.0%, 0%, HIGHEST_IN_MARKET"]),
        ("third", "March 2026", "Third", ["March 10, 2026: -, -, 0%, ABOVE_AVERAGE"]),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_has_the_rows_worked_out_by_hand(run, job):
    assert_same_rows(run(job), EXPECTED[job])


def test_calendar_has_every_day_of_the_month(run):
    days = {r[0]: r[1:] for r in run("calendar_month")}
    assert len(days) == 31
    assert days[ASOF] == (0, "Sun", False, *[None] * 8)
    assert days[D10] == (2, "Tue", True, 85.0, -17.07, 50.0, 120.0, 102.5, "LOWEST_IN_MARKET", "fast", "good")
    assert days[D12] == (2, "Thu", True, 90.0, 0.0, 0.0, 0.0, 90.0, "HIGHEST_IN_MARKET", "hot", "high")


def test_labels_and_bulletin_texts(spark):
    names = [("marrowby_g.c.", "Marrowby G.C."), ("ÉLAN_golf2go", "Élan Golf2Go"), ("", ""), (None, None)]
    labelled = spark.createDataFrame(names, "n string, e string").select(C.course_label("n"), "e").collect()
    assert all(got == expected for got, expected in labelled)
    numbers = [(-0.04, "0", "+0.0%"), (-0.05, "0", "-0.1%"), (2.5, "3", "+2.5%"), (-4.5, "-5", "-4.5%"), (None, None, None)]
    texts = spark.createDataFrame(numbers, "x double, w string, g string")
    assert all(r[0] == r[1] and r[2] == r[3] for r in texts.select(C.whole("x"), "w", C.format_gap("x"), "g").collect())
