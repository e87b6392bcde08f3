"""Approximate nearest neighbours by the order of nearest pivots.

Every vector is represented by the few pivots nearest to it, in order. An
inverted file lists for each pivot the vectors that name it and at which rank.
A query adds up, over its own pivots' lists, how well the ranks agree (the
footrule distance, turned round); the best-agreeing vectors are then ranked by
their exact cosine.

The pivots come from a bounded sample; every vector is indexed. Each task
indexes its part of the vectors in segments and keeps the nearest found for
each query. In a segment equal vectors are one entry with their smallest ids, so
that many copies of one vector don't take the places of others. Queries are searched in blocks of a fixed size.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part, nor do rows without an id;
rows sharing an id are one entry, of which the nearest counts; equal scores go
to the smaller id; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.llm.storage import read_table

PIVOTS = 256
NAMED = 128
#: Share of a segment, and the least number, that are compared exactly.
RERANKED, LEAST = 0.08, 200
SEGMENT = 10_000
QUERIES_AT_ONCE = 20_000


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (i, v) of the vectors that take part."""
    rows = vectors.select(F.col(id_col).cast("long").alias("i"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where(F.col("i").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def named_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    near = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :NAMED]


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[list[list[int]], np.ndarray]:
    """Each distinct vector with its ``most`` smallest ids; ``ids`` are in order."""
    holders: dict[bytes, list[int]] = {}
    firsts = []
    for at, (i, vector) in enumerate(zip(ids.tolist(), vectors + 0.0, strict=True)):  # -0.0 equals 0.0
        own = holders.setdefault(vector.tobytes(), [])
        if not own:
            firsts.append(at)
        if len(own) < most and own[-1:] != [i]:
            own.append(i)
    return list(holders.values()), vectors[firsts]


def inverted_file(names: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the vectors that name it and the rank at which they do."""
    flat = names.ravel()
    order = np.argsort(flat, kind="stable")
    ends = np.searchsorted(flat[order], np.arange(pivots + 1))
    vectors, ranks = np.divmod(order, names.shape[1])
    return [(vectors[a:b], ranks[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def agreement(query: np.ndarray, lists: list, size: int) -> np.ndarray:
    """How much each vector's footrule distance falls short of the largest possible."""
    out = np.zeros(size, np.int64)
    width = len(query)
    for rank, pivot in enumerate(query):
        vectors, ranks = lists[pivot]
        out[vectors] += 2 * (width - np.maximum(rank, ranks))
    return out


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k nearest vectors found for each query."""
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    asked = usable(queries, id_col, vector_col).dropDuplicates(["i"])
    sample = rows.groupBy("v").agg(F.min(F.xxhash64("i", F.lit("pivot"))).alias("h")).orderBy("h").limit(PIVOTS)
    chosen = sample.toPandas()
    empty = spark.createDataFrame([], "query_id long, vec_id long, score double")
    parts = [empty]
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    for block in range(blocks if len(chosen) else 0):
        own = asked.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == block).toPandas()
        pivots = matrix(chosen["v"])
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        found = matrix(own["v"]) if len(own) else np.empty((0, pivots.shape[1]))
        shared = spark.sparkContext.broadcast((pivots, own["i"].to_numpy(), found))
        parts.append(rows.mapInPandas(searcher(shared, k), "query_id long, vec_id long, score double"))
    best = parts[0]
    for part in parts[1:]:
        best = best.union(part)
    best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def searcher(shared, k: int):
    """The task that indexes its vectors and finds the nearest for a block of queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, names, queries = shared.value
        asked = named_pivots(queries, pivots) if len(names) else []
        norms = np.linalg.norm(queries, axis=1)
        kept: list[list[tuple[float, int]]] = [[] for _ in names]
        for batch in batches:
            for start in range(0, len(batch), SEGMENT):
                part = batch.iloc[start : start + SEGMENT].sort_values("i")
                holders, own = distinct_vectors(part["i"].to_numpy(), matrix(part["v"]), k + 1)
                firsts = np.array([h[0] for h in holders])
                sizes = np.linalg.norm(own, axis=1)
                lists = inverted_file(named_pivots(own, pivots), len(pivots))
                compared = max(LEAST, int(RERANKED * len(part)))
                for q, query in enumerate(queries):
                    order = np.argsort(-agreement(asked[q], lists, len(own)), kind="stable")
                    at = order[: compared + 1]
                    scores = (own[at] * query).sum(axis=1) / (sizes[at] * norms[q])
                    top = np.lexsort((firsts[at], -scores))
                    # ids repeated among the rows must not push out other ids
                    found = [(-float(scores[t]), i) for t in top[: 4 * k + 1] for i in holders[at[t]]]
                    more = kept[q] + [x for x in found if x[1] != names[q]]
                    best: dict[int, float] = {}
                    for score, i in sorted(more):
                        if len(best) < k:
                            best.setdefault(i, score)
                    kept[q] = [(score, i) for i, score in best.items()]
        out = [(names[q], i, -score) for q, found in enumerate(kept) for score, i in found]
        yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one (by id), among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
