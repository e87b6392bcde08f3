"""The observation table: one row per sighting of a bookable tee time.

A scraper visits each course's listings on several channels many times a day;
every bookable slot it sees becomes one row. Nothing in a row is guaranteed
non-null and no key is unique (a slot may legally repeat within one scrape).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("course_name", T.StringType(), True),
        T.StructField("source_channel", T.StringType(), True),
        # UTC wall-clock time without a zone
        T.StructField("scrape_timestamp", T.TimestampNTZType(), True),
        T.StructField("tee_date", T.DateType(), True),
        # start time, normally zero-padded HH:mm
        T.StructField("tee_time", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATION_SCHEMA.fields)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_observation_schema(actual: T.StructType) -> None:
    """Raise when a file's columns or types differ from the fixed schema."""
    expected = [(f.name, f.dataType) for f in OBSERVATION_SCHEMA.fields]
    got = [(f.name, f.dataType) for f in actual.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(expected, key=lambda x: x[0]):
        raise ValueError(
            "observation schema mismatch: expected "
            f"{[(n, t.simpleString()) for n, t in expected]}, "
            f"got {[(n, t.simpleString()) for n, t in got]}"
        )


def read_observations(spark: SparkSession, path: str, verify: bool = False) -> DataFrame:
    """Scan sightings with the explicit six-column schema.

    The explicit schema avoids inference and keeps column pruning and filter
    pushdown intact. With ``verify`` the files' own footers are compared with
    the schema first, so a file with other columns or types fails instead of
    being read as nulls.
    """
    if verify:
        for file in spark.read.schema(OBSERVATION_SCHEMA).parquet(path).inputFiles():
            check_observation_schema(spark.read.parquet(file).schema)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)


def read_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``tee_sightings`` table of a folder of Parquet tables."""
    return read_observations(spark, table_path(base_dir, "tee_sightings"))
