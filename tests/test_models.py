"""Held-out quality of the sell-out classifier and the price forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_SETTINGS as S
from slotwatch.models.forecast import price_forecast
from slotwatch.models.pricing import price_recommendation, priced_slots
from slotwatch.models.sellout import held_out_auc, sellout_scores, slot_examples
from slotwatch.operators.canonical import canonicalize
from slotwatch.plans import jobs
from slotwatch.sources.dimensions import read_alias_map
from slotwatch.sources.observations import OBSERVATION_SCHEMA, read_sightings


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sellout_auc_and_range(spark, sf01):
    examples = slot_examples(canonicalize(read_sightings(spark, sf01), read_alias_map(spark, sf01)), S.service_start)
    scores, scored = sellout_scores(examples, S.model_train_range, S.model_score_from, seed=7)
    assert held_out_auc(scored) >= 0.60
    stats = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sellout_probability").alias("lo"),
        F.max("sellout_probability").alias("hi"),
        F.count("sellout_probability").alias("non_null"),
    ).first()
    expected = examples.filter(F.col("tee_date") >= F.lit(S.model_score_from)).count()
    assert stats.n == stats.non_null == expected
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    again, _ = sellout_scores(examples, S.model_train_range, S.model_score_from, seed=7)
    keys = ["course_name", "source_channel", "tee_date", "tee_time"]
    a = scores.alias("a")
    b = again.alias("b")
    cond = None
    for k in keys:  # tee_time may be null: match keys null-safely
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    diff = a.join(b, cond, "full")
    assert diff.filter(~F.col("a.sellout_probability").eqNullSafe(F.col("b.sellout_probability"))).count() == 0


def test_forecast_beats_course_mean(spark, sf01):
    fc = jobs.market_price_forecast(spark, sf01).filter(F.col("abs_pct_error").isNotNull())
    rows = fc.collect()
    assert rows
    model_err = sum(r.abs_pct_error for r in rows) / len(rows)
    # naive baseline: every upcoming date priced at the course's past mean
    from slotwatch.operators.history import price_history

    canon_hist = price_history(
        read_sightings(spark, sf01).filter(F.col("scrape_timestamp") < F.lit("2026-03-16").cast("timestamp_ntz")),
        read_alias_map(spark, sf01),
        S.service_start,
        S.model_train_range[1],
    )
    means = {r.course_name: r.m for r in canon_hist.groupBy("course_name").agg(F.avg("avg_price").alias("m")).collect()}
    naive = [abs(means[r.course_name] - r.actual_price) / r.actual_price for r in rows if r.course_name in means]
    assert model_err <= sum(naive) / len(naive)


def test_each_lead_day_has_its_own_factor(spark):
    # made-up sightings: "a" halves its price by the last day, "b" has no past dates
    def seen(course, scraped, served, price):
        day = dt.date(2026, 2, served)
        return course, "brand", dt.datetime(2026, 2, scraped, 9), day, "07:00", price

    rows = [seen("a", 8, 10, 100.0), seen("a", 10, 10, 50.0), seen("a", 10, 12, 80.0), seen("b", 10, 11, 30.0)]
    got = price_forecast(spark.createDataFrame(rows, OBSERVATION_SCHEMA), dt.date(2026, 2, 10)).collect()
    found = {(r.course_name, r.tee_date.day): (r.forecast_price, r.basis) for r in got}
    assert len(found) == len(got) == 28
    assert found["a", 12] == ((80 * 0.75 + 75) / 2, "profile_and_lead_curve")
    assert found["a", 13] == (75.0, "course_mean")
    assert found["b", 11] == found["b", 20] == (30.0, "early_sightings")


def test_price_recommendation_laws_and_quality(spark, sf01):
    obs = canonicalize(read_sightings(spark, sf01), read_alias_map(spark, sf01))
    slots = priced_slots(obs, S.service_start)
    keys = ["course_name", "source_channel", "tee_date", "tee_time"]
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    advised = price_recommendation(slots, S.model_train_range, S.model_score_from)
    rows = advised.alias("a").join(slots.alias("s"), same).select("a.*", "s.sold").collect()
    assert len(rows) == slots.where(F.col("tee_date") >= F.lit(S.model_score_from)).count()
    for r in rows:
        assert 0 <= r.sell_chance <= 1 and 0 <= r.best_chance <= 1
        assert 0.8 * r.first_price - 1e-9 <= r.best_price <= 1.2 * r.first_price + 1e-9
        assert r.best_price * r.best_chance >= r.first_price * r.sell_chance
        assert (r.best_price - r.first_price) * (r.best_chance - r.sell_chance) <= 0
    higher = [r.sold for r in rows if r.best_price > r.first_price]
    lower = [r.sold for r in rows if r.best_price < r.first_price]
    assert min(len(higher), len(lower)) >= 0.05 * len(rows)
    assert sum(higher) / len(higher) >= sum(lower) / len(lower) + 0.10


def test_first_price_is_the_highest_of_the_first_scrape(spark):
    # made-up sightings: a later price and an unpriced copy don't count
    at = lambda h: dt.datetime(2026, 3, 1, h)
    day = dt.date(2026, 3, 10)
    rows = [("a", "brand", at(1), day, "07:00", p) for p in (50.0, 55.0, None)]
    rows += [("a", "brand", at(2), day, "07:00", 90.0), ("a", "brand", at(1), day, "08:00", None)]
    rows += [("a", "brand", at(3), day, "08:00", 60.0), ("a", "brand", None, day, "09:00", 60.0)]
    [slot] = priced_slots(spark.createDataFrame(rows, OBSERVATION_SCHEMA), None).collect()
    assert (slot.tee_time, slot.first_price, slot.sold, slot.lead_days) == ("07:00", 55.0, 1.0, 9.0)
