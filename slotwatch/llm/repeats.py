"""Removal of long passages that occur more than once, byte for byte.

Every window of ``length`` bytes has an anchor, the smallest hash among the
shorter strings in it. Equal windows have equal anchors, so only text around
anchors seen twice can repeat; it is cut into segments of windows with one
anchor, and equal segments are joined into one with a count.

Segments with one anchor meet in one task, in shards. Each shard has its
limited-context Burrows-Wheeler transform: its suffixes in the order of their
first block, with the block before each. The transforms are merged by refining
their interleave: sorting it by the blocks before lengthens the context by one
block, and neighbours that still agree have that much in common. Suffixes
without an equal neighbour are left out from then on, so nothing is sorted
again that is already told apart. After length / BLOCK rounds the intervals
that remain are the repeated windows.

Defined cases: null and empty texts stay as they are and have no passages;
texts shorter than a window lose nothing; repeated rows are documents of their
own and so repeat each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.language import blocks
from slotwatch.llm.storage import in_small_batches, read_table, stored
from slotwatch.llm.tables import hash_filter, in_filter

LENGTH = 200
#: Bytes of an anchor, and of a symbol of the transforms.
ANCHOR, BLOCK = 64, 25
FILTER_BITS = 27
#: Bytes of segments merged at once, and the most segments with one anchor
#: that one task takes; windows of more are counted one by one instead.
MERGED, CROWD = 500_000, 50_000

MULTIPLIERS = [np.uint64(0x9E3779B97F4A7C15 + 2 * k * k) for k in range(7)]


def spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def doubled(data: np.ndarray, levels: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... bytes at every place."""
    out = [data.astype(np.uint64) + np.uint64(1)]
    for k in range(levels):
        out.append(out[-1][: -1 << k] * MULTIPLIERS[k] + out[-1][1 << k :])
    return out


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def window_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: all anchor strings' hashes, each window's anchor (0: no window), ends."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    hashes = np.maximum(spread(doubled(data, 6)[6]), np.uint64(1))
    anchors = sliding(hashes, LENGTH - ANCHOR + 1, np.minimum)[: ends[-1]].copy()
    for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        anchors[max(start, end - LENGTH + 1) : end] = 0
    return hashes[: ends[-1]], anchors, ends


def long_texts(batch: pd.DataFrame) -> Iterator[tuple[list[int], list[bytes]]]:
    """Blocks of the texts that hold a window, with their row numbers."""
    at = [k for k, t in enumerate(batch["t"]) if t and len(t) * 4 >= LENGTH]
    done = 0
    for block in blocks([batch["t"].iloc[k] for k in at]):
        yield at[done : done + len(block)], [t.encode() for t in block]
        done += len(block)


def anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every string that is some window's anchor."""
    width = LENGTH - ANCHOR + 1
    for batch in batches:
        for _, texts in long_texts(batch):
            hashes, anchors, _ = window_anchors(texts)
            before = np.concatenate((np.zeros(width - 1, np.uint64), anchors))
            chosen = hashes == sliding(before, width, np.maximum)[: len(hashes)]
            yield pd.DataFrame({"anchor": hashes[chosen].view(np.int64)})


def block_symbols(data: np.ndarray) -> np.ndarray:
    """Hashes of the BLOCK = 16 + 8 + 1 bytes at every place that has as many."""
    one, _, _, eight, sixteen = doubled(data, 4)
    size = len(data) - BLOCK + 1
    mixed = sixteen[:size] * MULTIPLIERS[5] + eight[16 : 16 + size]
    return spread(mixed * MULTIPLIERS[6] + one[24 : 24 + size])


def tied(same: np.ndarray) -> np.ndarray:
    """Which places agree with a neighbour, where ``same`` compares each with the one before."""
    return same | np.append(same[1:], False)


def stable_order(values: np.ndarray, bits: int) -> np.ndarray:
    """Stable order of whole numbers below 2**bits: counting sorts of 16 bits each, lowest first."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    for k in range(16, bits, 16):
        order = order[np.argsort((values >> values.dtype.type(k)).astype(np.uint16)[order], kind="stable")]
    return order


def shard_transform(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A shard's symbols and its suffixes in the order of their first symbol."""
    symbols = block_symbols(np.frombuffer(b"".join(segments) + bytes(BLOCK - 1), np.uint8))
    return symbols, stable_order(symbols, 64)


def repeated_starts(shards: list[list[bytes]]) -> np.ndarray:
    """For the segments of all shards end to end: where a string of LENGTH bytes starts
    that also starts elsewhere. Strings that reach into a next segment count for nothing."""
    parts = [shard_transform(s) for s in shards]
    symbols = np.concatenate([p[0] for p in parts])
    bases = np.cumsum([0] + [len(p[0]) for p in parts[:-1]])
    sizes = np.array([len(s) for shard in shards for s in shard])
    into = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # bytes from the segment's start
    complete, preceded = into <= np.repeat(sizes, sizes) - BLOCK, into >= BLOCK
    interleave = np.concatenate([p[1] + base for p, base in zip(parts, bases, strict=True)])
    interleave = interleave[complete[interleave]]
    interleave = interleave[np.argsort(symbols[interleave], kind="stable")]
    own = symbols[interleave]
    same = np.append(False, own[1:] == own[:-1])
    ranks = np.zeros(len(symbols), np.uint32)  # of the symbols, which are told apart by now
    ranks[interleave] = np.cumsum(~same)
    for _ in range(LENGTH // BLOCK - 1):
        keep = tied(same)
        interleave, group = interleave[keep], np.cumsum(~same)[keep]
        # suffixes one block longer, where the segment goes back as far
        inside = preceded[interleave]
        interleave, group = interleave[inside] - BLOCK, group[inside]
        order = stable_order(ranks[interleave], 32)
        interleave, group = interleave[order], group[order]
        own = ranks[interleave]
        same = np.append(False, (own[1:] == own[:-1]) & (group[1:] == group[:-1]))[: len(own)]
    out = np.zeros(len(symbols), bool)
    out[interleave[tied(same)]] = True
    return out


def runs(flags: np.ndarray) -> list[list[int]]:
    """[start, end) of every run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges.reshape(-1, 2).tolist()


def merge_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For segments in the order of their anchors: the repeated window starts of each, as runs."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        # copies of a segment that meets no other one repeat whole
        alone = (rows["n"] > 1) & ~rows.duplicated("anchor", keep=False)
        whole = [[[0, len(s) - LENGTH + 1]] for s in rows["segment"][alone]]
        found = pd.DataFrame({"key": rows["key"][alone], "spans": whole})
        return pd.concat([found, compare(rows[~alone])]) if not alone.all() else found

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        segments = rows["segment"].tolist()
        shards = [segments[k : k + 2000] for k in range(0, len(segments), 2000)]
        flags = repeated_starts(shards)
        ends = np.cumsum([len(s) for s in segments])
        spans = [
            [[0, len(s) - LENGTH + 1]] if n > 1 else runs(flags[end - len(s) : end - LENGTH + 1])
            for s, n, end in zip(segments, rows["n"], ends, strict=True)
        ]
        return pd.DataFrame({"key": rows["key"], "spans": spans})

    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += int(batch["segment"].map(len).sum())
        if size >= MERGED:
            rows = pd.concat(waiting)
            complete = rows["anchor"] != rows["anchor"].iloc[-1]
            if complete.any():
                yield solve(rows[complete])
            waiting = [rows[~complete]]
            size = int(waiting[0]["segment"].map(len).sum())
    if waiting:
        yield solve(pd.concat(waiting))


def repeated_passages(texts: DataFrame) -> DataFrame:
    """For rows (i, t): the spans of window starts that repeat, as (i, h, at, spans)."""
    spark = in_small_batches(texts).sparkSession
    several = texts.mapInPandas(anchor_rows, "anchor long").groupBy("anchor").count().where("count > 1")

    shared = spark.sparkContext.broadcast(hash_filter(several.select("anchor"), FILTER_BITS))

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, texts in long_texts(batch):
                _, anchors, ends = window_anchors(texts)
                starts = np.append(0, ends[:-1])
                firsts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                firsts = np.unique(np.concatenate((firsts, starts[starts < len(anchors)])))
                lasts = np.append(firsts[1:], len(anchors))
                own = anchors[firsts]
                keep = (own > 0) & in_filter(shared.value, own)
                doc = np.searchsorted(ends, firsts[keep], "right")
                place = firsts[keep] - starts[doc]
                size = lasts[keep] - firsts[keep] + LENGTH - 1
                which = np.array(rows)[doc]
                yield pd.DataFrame(
                    {
                        "i": batch["i"].iloc[which].to_numpy(),
                        "h": batch["h"].iloc[which].to_numpy(),
                        "at": place,
                        "anchor": own[keep].view(np.int64),
                        "segment": [
                            texts[d][a : a + n]
                            for d, a, n in zip(doc.tolist(), place.tolist(), size.tolist(), strict=True)
                        ],
                    }
                )

    kinds = "i long, h long, at long, anchor long, segment binary"
    key = F.md5("segment")
    found = stored(texts.mapInPandas(segment, kinds).withColumn("key", key), "segments")
    distinct = found.groupBy("anchor", "key").agg(F.first("segment").alias("segment"), F.count("*").alias("n"))
    distinct = stored(distinct, "distinct-segments")
    crowded = stored(distinct.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded")

    usual = distinct.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    kinds = "key string, spans array<array<long>>"
    spans = usual.select("anchor", "key", "segment", "n").mapInPandas(merge_segments, kinds)

    start = F.explode(F.sequence(F.lit(0), F.length("segment") - LENGTH)).alias("start")
    windows = distinct.join(crowded, "anchor", "left_semi").select("key", "n", "segment", start)
    windows = windows.select("key", "n", "start", F.md5(F.expr(f"substring(segment, start + 1, {LENGTH})")).alias("w"))
    again = windows.groupBy("w").agg(F.sum("n").alias("times")).where("times > 1")
    one = F.array(F.col("start").cast("long"), (F.col("start") + 1).cast("long"))
    singly = windows.join(again, "w").groupBy("key").agg(F.collect_list(one).alias("spans"))
    return found.select("i", "h", "at", "key").join(spans.union(singly), "key").where(F.size("spans") > 0)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``removed``, the byte spans of repeated passages, and ``kept``, the other bytes."""
    text_hash = F.xxhash64(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("i"), text_hash.alias("h"), F.col(text_col).alias("t"))
    found = repeated_passages(rows).select(
        "i", "h", F.transform("spans", lambda s: F.array(s[0] + F.col("at"), s[1] + F.col("at") + LENGTH - 1)).alias("s")
    )
    found = found.groupBy(F.col("i").alias("_of"), F.col("h").alias("_text")).agg(
        F.flatten(F.collect_list("s")).alias("_spans")
    )

    @F.pandas_udf("removed array<array<long>>, kept binary")
    def drop(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = (text or "").encode()
            removed: list[list[int]] = []
            for a, b in sorted(map(tuple, own)) if own is not None else []:
                if removed and a <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], int(b))
                else:
                    removed.append([int(a), int(b)])
            edges = [0, *(x for span in removed for x in span), len(data)]
            out.append((removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(out, columns=["removed", "kept"])

    columns = [c for c in docs.columns if c.lower() not in ("removed", "kept")]
    marked = docs.select(*columns, F.col(id_col).cast("long").alias("_i"), text_hash.alias("_h"))
    same = F.col("_i").eqNullSafe(F.col("_of")) & (F.col("_h") == F.col("_text"))
    judged = marked.join(found, same, "left").withColumn("_out", drop(F.col(text_col), F.col("_spans")))
    return judged.select(*columns, "_out.removed", "_out.kept")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and a digest of every document after passages of 200 repeated bytes are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return drop_repeated_passages(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
