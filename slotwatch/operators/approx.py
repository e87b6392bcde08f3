"""Approximate monitoring aggregates for very large histories.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a small
group keeps its hashed values exactly (list and set modes), so its count is
exact, and a large group switches to a compact HLL array whose relative
standard error is about 0.8 % at lgK = 14. Quantiles use Greenwald-Khanna
summaries (``percentile_approx``). Both merge map-side, so a hot course never
brings its raw values into one task, and sketches could be stored per day
and unioned later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL array size: about 0.8 % relative standard error for large
# groups, so a 5 % bound is six standard errors away.
HLL_LG_K = 14
# GK accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_slots(obs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (course, service date): exact sightings, estimated distinct
    (channel, tee time) pairs (null a value) and distinct scrapes."""
    base = obs.filter(F.col("course_name").isNotNull() & F.col("tee_date").isNotNull())
    # JSON of the pair omits null fields, so every (channel, tee time)
    # combination, nulls included, has its own text
    slot_key = F.to_json(F.struct("source_channel", "tee_time"))
    # timestamp without zone as text: zone-free and unique per microsecond
    scrape_key = F.col("scrape_timestamp").cast("string")
    return base.groupBy("course_name", "tee_date").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(slot_key, lg_k)).cast("double").alias("approx_slots"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(scrape_key, lg_k)), F.lit(0))
        .cast("double")
        .alias("approx_scrapes"),
    )


def approx_price_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (course, service date): price count, exact min/max and
    approximate median and 90th percentile (values taken from the data)."""
    base = obs.filter(
        F.col("course_name").isNotNull() & F.col("tee_date").isNotNull() & F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        base.groupBy("course_name", "tee_date")
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.min("price").alias("min_price"),
            q.alias("_q"),
            F.max("price").alias("max_price"),
        )
        .select(
            "course_name",
            "tee_date",
            "prices",
            "min_price",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            "max_price",
        )
    )
