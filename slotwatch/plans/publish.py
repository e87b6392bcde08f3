"""Publishes reports as stored tables in display order.

All reports switch to their new versions with one snapshot. A service date whose
rows are the same as before keeps its file, so publishing again costs no storage;
one that has no rows any more disappears.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwatch.functions import columns as C
from slotwatch.sources.snapshots import SnapshotStore

BY = "tee_date"


def fingerprints(rows: DataFrame) -> dict[str | None, tuple]:
    """For each service date the number of its rows and a sum of their hashes.

    Doubles count to nine digits; the order in which an average was added up may
    change the last ones.
    """
    same = [C.exact(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in rows.schema]
    total = F.sum(F.xxhash64(*same).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(BY).agg(F.count("*"), total).collect()}


def folder_of(day: object) -> str:
    return f"{BY}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"


def publish(store: SnapshotStore, reports: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> dict[str, DataFrame]:
    """Store reports, given with the order of their rows within a service date; returns the stored ones."""
    before = store.snapshot()
    store.recent = store.recent or [before]
    versions = {}
    for name, (rows, order) in reports.items():
        written = store.write(name, rows, BY, order)
        new = replace(before, versions=written)
        old, now = (
            fingerprints(store.read(s, name, rows.schema, s.partitions(name))) for s in (before, new)
        )
        same = {(name, folder_of(day)) for day, value in now.items() if old.get(day) == value}
        versions.update({part: before.versions[part] if part in same else own for part, own in written.items()})
    after = replace(before, number=before.number + 1, versions=versions)
    if versions == before.versions:
        store.tidy()
    else:
        store.commit(after)
    return {
        name: store.read(after, name, rows.schema, after.partitions(name)) for name, (rows, _) in reports.items()
    }


def contents(stored: dict[str, DataFrame]) -> DataFrame:
    """Rows and courses of each service date of stored reports."""
    counted = [
        rows.groupBy(F.lit(name).alias("report"), BY).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("course_name").alias("courses")
        )
        for name, rows in stored.items()
    ]
    out = counted[0]
    for more in counted[1:]:
        out = out.union(more)
    return out
