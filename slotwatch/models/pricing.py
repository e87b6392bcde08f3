"""Which price earns most: a demand curve for tee times and the best price on it.

Prices follow the course, the channel, the weekday and the hour, and so does
demand; comparing prices alone would show that dear tee times sell well. So the
usual price is learned first, and then how the chance of selling falls as a price
rises above it. The curve of every slot runs through its own predicted chance and
never rises with the price. The advised price is the one within a fifth of the
first price that has the highest price times chance.

Only what is known at a slot's first sighting enters its advice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.llm.storage import stored
from slotwatch.operators.lifecycle import DAY_KEY, SLOT_KEY, drop_null_keys

KINDS = ["course_name", "source_channel", "weekday", "tee_hour"]
#: Prices tried, in percent of the first one.
TRIED = (80, 120)
#: How far from the usual price, as a logarithm, a price counts. The curve is needed
#: no further, and prices beyond are mostly errors in the listing.
DEAREST = 0.2
FIT_TASKS = 16


def priced_slots(obs: DataFrame, service_start: dt.date | None) -> DataFrame:
    """Slots with a first price above zero, what is known at their first sighting, and whether they sold."""
    base = drop_null_keys(obs, DAY_KEY)
    if service_start is not None:
        base = base.where(F.col("tee_date") >= F.lit(service_start))
    # the earliest scrape first, and in it the highest price
    sighting = F.struct("scrape_timestamp", F.col("price").isNull(), (-F.col("price")).alias("negative"))
    slots = base.groupBy(*SLOT_KEY).agg(
        F.max("scrape_timestamp").alias("last"),
        F.min(F.when(F.col("scrape_timestamp").isNotNull(), sighting)).alias("first"),
    )
    sold = F.col("last") < F.max("last").over(Window.partitionBy(*DAY_KEY))
    lead = F.datediff("tee_date", F.to_date("first.scrape_timestamp"))
    slots = slots.select(
        *SLOT_KEY,
        (-F.col("first.negative")).alias("first_price"),
        sold.cast("double").alias("sold"),
        C.iso_weekday("tee_date").cast("string").alias("weekday"),
        F.coalesce(C.tee_hour("tee_time").cast("string"), F.lit("none")).alias("tee_hour"),
        F.least(F.greatest(lead, F.lit(0)), F.lit(30)).cast("double").alias("lead_days"),
    )
    slots = slots.where((F.col("first_price") > 0) & (F.col("first_price") < float("inf")))
    return slots.withColumn("log_price", F.log("first_price"))


def demand_pipeline() -> Pipeline:
    """Predicts the usual price, then the chance of selling from the kind of slot and how dear it is."""
    indexed, encoded = [f"{c}_at" for c in KINDS], [f"{c}_is" for c in KINDS]
    usual = LinearRegression(featuresCol="kind", labelCol="log_price", predictionCol="usual", regParam=0.001)
    chance = LogisticRegression(featuresCol="features", labelCol="sold", regParam=0.0005, maxIter=60)
    return Pipeline(
        stages=[
            StringIndexer(inputCols=KINDS, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="kind"),
            usual,
            SQLTransformer(
                statement=f"SELECT *, greatest(-{DEAREST}, least({DEAREST}, log_price - usual)) AS dear FROM __THIS__"
            ),
            VectorAssembler(inputCols=["dear", "lead_days", "kind"], outputCol="features"),
            chance.setPredictionCol("would_sell"),
        ]
    )


def chance_at(odds: Column, fall: float, percent: Column) -> Column:
    """Chance of selling at a price in percent of the first one."""
    return 1 / (1 + F.exp(fall * F.log(percent / 100) - odds))


def price_recommendation(slots: DataFrame, learn_range: tuple[dt.date, dt.date], advise_from: dt.date) -> DataFrame:
    """The price with the highest expected fee for each slot of :func:`priced_slots` from ``advise_from`` on.

    Learning reads the slots many times, so they are stored first.
    """
    slots = stored(slots, "priced-slots")
    past = slots.where(F.col("tee_date").between(*map(F.lit, learn_range)))
    # the same rows in the same tasks give the same model
    past = past.repartition(FIT_TASKS, *SLOT_KEY).sortWithinPartitions(*SLOT_KEY)
    model = demand_pipeline().fit(past)
    fall = round(max(0.0, -float(model.stages[-1].coefficients[0])), 6)
    scored = model.transform(slots.where(F.col("tee_date") >= F.lit(advise_from)))
    odds = F.round(vector_to_array("rawPrediction")[1], 6)

    tried = F.sequence(*map(F.lit, TRIED))
    price = lambda percent: F.when(percent == 100, F.col("first_price")).otherwise(F.col("first_price") * percent / 100)
    offer = lambda percent: F.struct(
        (price(percent) * chance_at(F.col("odds"), fall, percent)).alias("fee"),
        price(percent).alias("price"),
        chance_at(F.col("odds"), fall, percent).alias("chance"),
    )
    best = F.array_max(F.transform(tried, offer))
    advised = scored.withColumn("odds", odds).withColumn("best", best)
    return advised.select(
        *SLOT_KEY,
        "first_price",
        chance_at(F.col("odds"), fall, F.lit(100)).alias("sell_chance"),
        F.col("best.price").alias("best_price"),
        F.col("best.chance").alias("best_chance"),
    )
