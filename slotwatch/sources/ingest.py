"""Ingest raw sightings into the observation table.

The table keeps every input row unchanged (no trimming, case folding,
canonical names or de-duplication: a slot may legally repeat within one
scrape) and is partitioned by service date, null dates included. A check
report with null and malformed counts is written beside it; its checks are
row-level, so it costs one extra pass with map-side partial aggregation and
no shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_CHANNELS
from slotwatch.functions import columns as C
from slotwatch.sources.observations import OBSERVATION_COLUMNS, read_observations


def ingest_checks(obs: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """(check, failing, total): nulls per column, tee times that are not
    zero-padded HH:mm, channels outside the list."""
    tee_time = F.col("tee_time")
    channel = F.col("source_channel")
    checks = [(f"null_{c}", F.col(c).isNull()) for c in OBSERVATION_COLUMNS]
    checks += [
        ("tee_time_malformed", tee_time.isNotNull() & ~tee_time.rlike(C.PADDED_TIME_PATTERN)),
        ("channel_outside_list", channel.isNotNull() & ~channel.isin(list(channels))),
    ]
    totals = obs.agg(
        F.count(F.lit(1)).alias("_total"),
        *[C.count_where(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(checks)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias("failing"),
                F.col("_total").cast("long").alias("total"),
            )
            for i, (name, _) in enumerate(checks)
        ]
    )
    return totals.select(F.inline(rows))


def ingest_observations(
    spark: SparkSession,
    source: str,
    target: str,
    report: str,
    channels: tuple[str, ...] = DEFAULT_CHANNELS,
) -> DataFrame:
    """Store ``source`` at ``target`` partitioned by tee_date and write the
    check report to ``report``; returns the stored table.

    The files' own schema is verified first, so a file with other columns or
    types fails the job. Re-running replaces the stored data.
    """
    obs = read_observations(spark, source, verify=True)
    # cluster rows by date so each date partition gets a few large files;
    # the rebalance lets adaptive execution split a large date across tasks
    obs.hint("rebalance", "tee_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"  # dates missing from the input go
    ).partitionBy("tee_date").parquet(target)
    stored = read_observations(spark, target)
    ingest_checks(stored, channels).coalesce(1).write.mode("overwrite").parquet(report)
    return stored.select(*OBSERVATION_COLUMNS)
