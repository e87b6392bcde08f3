"""Removal of lines that many documents repeat.

Every task notes its line hashes in two Bloom filters: seen once and seen
twice. Merged, the second filter holds every line that occurs in two or more
documents, and few others. Only lines it holds are shuffled, to be confirmed by
exact counting and to find the document that keeps them. The filters have a
fixed size: a corpus that overfills them shuffles more lines and gets the same
result.

Defined cases: a null text is one empty line and stays null; a null id counts
as one document that comes before all others; rows sharing an id count as one
document; an empty table gives an empty result. All columns of the input are
kept (a column named like an output is replaced).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, read_table, stored
from slotwatch.llm.tables import cut, has_bits, merged, set_bits

SPACES = " \t\n\x0b\x0c\r"
NO_ID = -(2**63)


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None for a key too short to judge."""
    key = line.strip(SPACES)
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode().lower())  # bytes.lower() changes A-Z only


def text_keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or "").split("\n")}
    keys.discard(None)
    return keys


def places(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """The two bit positions of each key, shaped (keys, 2)."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return halves >> np.uint64(64 - filter_bits)


def held(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether both positions of each key are set."""
    return has_bits(bits, at).all(axis=1)


def repeated_line_filter(
    texts: DataFrame, text_col: str, min_chars: int, filter_bits: int
) -> np.ndarray:
    """Bloom filter of the lines that occur in two or more rows."""

    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice, once = (np.zeros(1 << filter_bits - 3, np.uint8) for _ in range(2))
        for batch in batches:
            keys = [k for t in batch["t"] for k in text_keys(t, min_chars)]
            if keys:
                at = places(keys, filter_bits)
                _, first, n = np.unique(at[:, 0], return_index=True, return_counts=True)
                set_bits(twice, at[first[n > 1]].ravel())
                same = np.isin(at[:, 0], at[first[n > 1], 0])
                set_bits(twice, at[same | held(once, at)].ravel())
                set_bits(once, at.ravel())
        yield from cut([twice, once])

    def merge(total: np.ndarray, more: np.ndarray) -> None:
        total[0] |= more[0] | (total[1] & more[1])
        total[1] |= more[1]

    filled = texts.select(F.col(text_col).alias("t")).mapInPandas(note, "part int, data binary")
    return merged(filled, np.uint8, 1 << filter_bits - 3, merge)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    filter_bits: int = 26,
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents from all but the one with the largest id.

    Lines are compared without surrounding white space and A-Z in lower case.
    The text column holds what stays; n_lines counts the lines there were and
    n_dropped those removed.
    """
    spark = in_small_batches(docs).sparkSession
    bits = repeated_line_filter(docs, text_col, min_chars, filter_bits)
    shared = spark.sparkContext.broadcast(bits)

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids = [], []
            for i, t in zip(batch["i"], batch["t"], strict=True):
                own = text_keys(t, min_chars)
                keys += own
                ids += [i] * len(own)
            if keys:
                keep = np.flatnonzero(held(shared.value, places(keys, filter_bits)))
                yield pd.DataFrame({"key": [keys[k] for k in keep], "i": [ids[k] for k in keep]})

    known_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    rows = docs.select(known_id.alias("i"), F.col(text_col).alias("t"))
    suspects = stored(rows.mapInPandas(suspect, "key binary, i long"), "suspected-lines")
    repeated = (
        suspects.groupBy("key")
        .agg(F.countDistinct("i").alias("n"), F.max("i").alias("keeper"))
        .where(F.col("n") >= min_docs)
    )
    drops = (
        suspects.join(repeated, "key")
        .where("i < keeper")
        .groupBy(F.col("i").alias("_id"))
        .agg(F.collect_set("key").alias("_drop"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep_rest(texts: pd.Series, drop: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, drop, strict=True):
            lines = (text or "").split("\n")
            gone = set() if keys is None else {bytes(k) for k in keys}
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            same = len(kept) == len(lines)
            out.append((text if same else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    judged = (
        docs.select(*columns)
        .withColumn("_id", known_id)
        .join(drops, "_id", "left")
        .withColumn("_kept", keep_rest(F.col(text_col), F.col("_drop")))
    )
    return judged.select(
        *[F.col("_kept.text").alias(c) if c == text_col else F.col(c) for c in columns],
        F.col("_kept.n_lines").alias("n_lines"),
        F.col("_kept.n_dropped").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document after repeated lines are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
