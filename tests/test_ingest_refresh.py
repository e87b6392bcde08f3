"""Ingest round trip and incremental refresh against full recomputation.

Sightings in the refresh test are made up for the test.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from slotwatch.sources.ingest import ingest_observations
from slotwatch.sources.observations import OBSERVATION_SCHEMA, read_sightings, table_path


def shared_dir(spark, prefix):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix=prefix, dir=root) if root.startswith("/") else f"{root}/{prefix}"


def test_ingest_keeps_every_row(spark, odd):
    out = shared_dir(spark, "ingest-")
    stored = ingest_observations(spark, table_path(odd, "tee_sightings"), f"{out}/t", f"{out}/r")
    source = read_sightings(spark, odd)
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    again = ingest_observations(spark, table_path(odd, "tee_sightings"), f"{out}/t", f"{out}/r")
    assert again.count() == source.count()
    checks = {r.check: r.failing for r in spark.read.parquet(f"{out}/r").collect()}
    assert checks["null_tee_date"] == source.filter(F.col("tee_date").isNull()).count()


def test_ingest_rejects_other_schema(spark):
    out = shared_dir(spark, "ingest-bad-")
    spark.range(3).withColumnRenamed("id", "price").write.mode("overwrite").parquet(f"{out}/bad")
    with pytest.raises(ValueError):
        ingest_observations(spark, f"{out}/bad", f"{out}/t", f"{out}/r")


def test_ingest_rejects_one_bad_file_among_good_ones(spark):
    out = shared_dir(spark, "ingest-mixed-")
    spark.createDataFrame(ROWS, OBSERVATION_SCHEMA).write.parquet(f"{out}/in")
    spark.range(3).withColumnRenamed("id", "price").write.mode("append").parquet(f"{out}/in")
    with pytest.raises(ValueError):
        ingest_observations(spark, f"{out}/in", f"{out}/t", f"{out}/r")


def test_ingest_again_drops_dates_that_are_gone(spark):
    out = shared_dir(spark, "ingest-again-")
    rows = spark.createDataFrame(ROWS, OBSERVATION_SCHEMA)
    rows.write.parquet(f"{out}/first")
    rows.filter(F.col("tee_date") == D2).write.parquet(f"{out}/second")
    ingest_observations(spark, f"{out}/first", f"{out}/t", f"{out}/r")
    left = ingest_observations(spark, f"{out}/second", f"{out}/t", f"{out}/r")
    assert {r.tee_date for r in left.collect()} == {D2}


D1, D2 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)


def t(h, m=0):
    return dt.datetime(2026, 3, 8, h, m)


ROWS = [
    ("a", "brand", t(1), D1, "07:00", 50.0),
    ("a", "brand", t(2), D1, "07:00", 50.0),
    ("a", "brand", t(1), D1, "07:10", 55.0),
    ("b", "golfnow", t(1), D1, "07:00", 40.0),
    ("b", "golfnow", t(3), D1, "07:20", None),
    ("a", "brand", t(2), D2, "08:00", 60.0),
    (None, "brand", t(2), D2, "08:00", 60.0),
    ("a", "brand", t(4), D2, "08:10", 65.0),
    ("b", "golfnow", t(1), None, "09:00", 10.0),
]
