"""Sell-out classifier: will a listed tee time sell?

Examples are occupancy-labelled slots (label 1 = OCCUPIED). Every feature is
known when the slot is first seen: course, channel, weekday of the service
date, tee hour, lead time from the first sighting to the service date, the
price at the first sighting and its ratio to the first prices of the other
slots of the same (course, channel, service date). Nothing from later scrapes
(last sighting, minutes on the market) is used.

The model is a pyspark.ml gradient-boosted tree ensemble (sell-out depends
on interactions of price, time of day and weekday, which trees pick up
without hand-made crosses), trained on the earlier service dates and applied
to the later ones; training and scoring are distributed DataFrame jobs. The
course itself enters through the relative price, not as an identifier, so
the model also scores courses it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import DAY_KEY, SLOT_KEY, drop_null_keys

CATEGORICAL = ["source_channel"]
TRAIN_PARTITIONS = 64
NUMERIC = [
    "weekday",
    "tee_hour",
    "lead_days",
    "log_first_price",
    "price_ratio",
    "price_missing",
    "weekend",
    "twilight",
    "morning",
]


def slot_examples(obs: DataFrame, service_start: dt.date | None) -> DataFrame:
    """One row per slot with first-sighting features and the sell-out label."""
    base = drop_null_keys(obs, DAY_KEY)
    if service_start is not None:
        base = base.filter(F.col("tee_date") >= F.lit(service_start))
    priced = F.col("price").isNotNull()
    sighting = F.struct("scrape_timestamp", F.col("price").isNull().alias("unpriced"), "price")
    slots = base.groupBy(*SLOT_KEY).agg(
        F.min("scrape_timestamp").alias("first_seen_at"),
        F.max("scrape_timestamp").alias("last_seen_at"),
        # lowest price at the first sighting itself, null if it had none
        F.min(F.when(F.col("scrape_timestamp").isNotNull(), sighting))["price"].alias("_opening"),
        # lowest price at the earliest timed priced scrape, for reports over finished days
        F.min_by(
            F.when(priced, F.col("price")),
            F.when(priced & F.col("scrape_timestamp").isNotNull(), F.struct("scrape_timestamp", "price")),
        ).alias("first_price"),
    )
    day = Window.partitionBy(*DAY_KEY)
    # the first prices of other slots listed up to then
    known = day.orderBy("first_seen_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    others = F.count("_opening").over(known) - F.col("_opening").isNotNull().cast("int")
    total = F.coalesce(F.sum("_opening").over(known), F.lit(0.0)) - F.coalesce("_opening", F.lit(0.0))
    # means are rounded so summation order cannot change them
    slots = slots.select(
        "*",
        F.max("last_seen_at").over(day).alias("_last_scrape"),
        C.round_half_away(C.safe_div(total, others), 9).alias("_others_opening"),
        C.round_half_away(F.avg("first_price").over(day), 9).alias("_group_first_price"),
    )
    hour = C.tee_hour("tee_time")
    weekday = C.iso_weekday("tee_date")
    first_price = F.coalesce(F.col("_opening"), F.col("_others_opening"))
    return slots.select(
        *SLOT_KEY,
        F.when(F.col("last_seen_at") < F.col("_last_scrape"), 1.0).otherwise(0.0).alias("label"),
        weekday.cast("double").alias("weekday"),
        F.coalesce(hour.cast("double"), F.lit(-1.0)).alias("tee_hour"),
        F.coalesce(
            F.datediff("tee_date", F.to_date("first_seen_at")).cast("double"), F.lit(0.0)
        ).alias("lead_days"),
        F.coalesce(F.log1p(F.greatest(first_price, F.lit(0.0))), F.lit(0.0)).alias("log_first_price"),
        F.coalesce(C.safe_div(F.col("_opening"), F.col("_others_opening")), F.lit(1.0)).alias(
            "price_ratio"
        ),
        F.col("_opening").isNull().cast("double").alias("price_missing"),
        F.col("first_price").alias("first_price"),
        C.safe_div(F.col("first_price"), F.col("_group_first_price")).alias("relative_first_price"),
        (weekday >= 6).cast("double").alias("weekend"),
        F.coalesce((hour >= 15).cast("double"), F.lit(0.0)).alias("twilight"),
        F.coalesce((hour < 9).cast("double"), F.lit(0.0)).alias("morning"),
    )


def sellout_pipeline(seed: int) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in CATEGORICAL] + NUMERIC, outputCol="features"
    )
    model = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed
    )
    return Pipeline(stages=[*indexers, assembler, model])


def sellout_scores(
    examples: DataFrame,
    train_range: tuple[dt.date, dt.date],
    score_from: dt.date,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Fit on slots of ``train_range`` and score slots from ``score_from``.

    The ensemble uses no row subsampling and a fixed seed, so the same input
    and seed give the same scores.

    Returns (scores, scored examples with labels) so callers can measure the
    held-out quality.
    """
    d = F.col("tee_date")
    # A fixed hash partitioning and order make the fitted trees independent
    # of shuffle fetch order, which would otherwise change the rows seen by
    # the split-candidate sampling.
    train = (
        examples.filter(d.between(F.lit(train_range[0]), F.lit(train_range[1])))
        .repartition(TRAIN_PARTITIONS, *SLOT_KEY)
        .sortWithinPartitions(*SLOT_KEY)
    )
    score = examples.filter(d >= F.lit(score_from))
    fitted = sellout_pipeline(seed).fit(train)
    scored = fitted.transform(score).withColumn(
        "sellout_probability", vector_to_array("probability")[1]
    )
    out = scored.select(
        *SLOT_KEY,
        F.least(F.greatest(F.coalesce("sellout_probability", F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias(
            "sellout_probability"
        ),
    )
    return out, scored


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores against the labels."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="sellout_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored)


# Bands of a slot's first price relative to its day's mean first price.
PRICE_BANDS = [("below_90", 0.90), ("90_97", 0.97), ("97_103", 1.03), ("103_110", 1.10)]


def sellout_by_price_band(examples: DataFrame) -> DataFrame:
    """Occupancy of slots by how their first listed price compares with the
    mean first price of their (course, channel, service date): the demand
    response to relative price, per course."""
    r = F.col("relative_first_price")
    band = F.when(r.isNull(), F.lit("unknown"))
    for name, upper in PRICE_BANDS:
        # the middle band includes its upper edge
        band = band.when(r <= upper if name == "97_103" else r < upper, F.lit(name))
    band = band.otherwise(F.lit("above_110"))
    return (
        examples.groupBy("course_name", band.alias("price_band"))
        .agg(F.count(F.lit(1)).alias("slots"), F.sum("label").cast("long").alias("occupied"))
        .withColumn("occupancy_percent", C.percent("occupied", "slots", 2))
    )
