"""Language identification of documents that may mix languages.

A document is cut into short pieces. Every piece has a likelihood under each
language, the product of its character n-gram probabilities. Expectation-
maximisation over the pieces gives the document's language proportions, for
growing sets of languages; the set with the best penalised likelihood is kept
and its largest member is the document's language.

Defined cases: null text and text without a letter get ``und`` and score 0;
with nothing to learn from, every document gets ``und``. Repeated rows get
equal answers, ties go to the first language in sort order, and all columns of
the input are kept (a column named like an output is replaced).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, read_table

UNDETERMINED = "und"
CODE_BITS = 16
PIECE_BYTES = 64
NGRAM = 3
BLOCK_BYTES = 2_000_000
#: What a further language must gain in log-likelihood, times log(pieces + 1).
PENALTY = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[i]`` holds the log-probability of each n-gram code in ``languages[i]``."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram code at every byte of the texts laid end to end, and each text's start."""
    gap = b" " * NGRAM
    parts = [b" " + t.lower().encode() + gap for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts) + gap, np.uint8).astype(np.uint32)
    size = int(ends[-1])
    codes = np.zeros(size, np.uint32)
    for k in range(NGRAM):
        codes = codes * np.uint32(257) + data[k : k + size]
    codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - CODE_BITS)
    # n-grams that would reach into the next text repeat the one before them
    for k in range(1, NGRAM):
        codes[ends - k] = codes[ends - NGRAM]
    return codes, np.concatenate(([0], ends[:-1]))


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    key_col: str = "doc_id",
    docs_per_language: int = 4000,
) -> LanguageModel:
    """Count n-grams in about ``docs_per_language`` documents of each language.

    The documents are chosen by a hash of their key. The model holds
    ``2**CODE_BITS`` numbers for each language, whatever the corpus size.
    """
    rows = in_small_batches(labelled).select(
        F.col(key_col).alias("k"), F.col(text_col).alias("t"), F.col(lang_col).alias("l")
    ).where("l is not null and t is not null")
    share = rows.groupBy("l").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    unit = F.pmod(F.xxhash64("k", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    chosen = rows.join(F.broadcast(share), "l").where(unit < F.col("share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("l"):
                for texts in blocks(group["t"].tolist()):
                    found = np.bincount(ngram_codes(texts)[0], minlength=1 << CODE_BITS)
                    sums[lang] = sums.get(lang, 0) + found
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"l": lang, "code": at.astype("int32"), "n": n[at]})

    counts = (
        chosen.select("l", "t")
        .repartition(8)
        .mapInPandas(count, "l string, code int, n long")
        .groupBy("l", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(counts["l"].unique()))
    log_p = np.zeros((len(languages), 1 << CODE_BITS), np.float32)
    for i, lang in enumerate(languages):
        own = counts[counts["l"] == lang]
        n = np.full(1 << CODE_BITS, 0.05)
        n[own["code"].to_numpy()] += own["n"].to_numpy()
        log_p[i] = np.log(n / n.sum())
    return LanguageModel(languages, log_p)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts that hold about ``BLOCK_BYTES`` characters, one text at least."""
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def fit_mixture(
    like: np.ndarray, starts: np.ndarray, doc: np.ndarray, allowed: np.ndarray, rounds: int = 12
) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document and its log-likelihood."""
    size = np.diff(np.append(starts, len(doc)))[:, None]
    theta = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = theta[doc] * like
        joint /= joint.sum(1, keepdims=True) + 1e-300
        theta = np.add.reduceat(joint, starts, axis=0) / size
    total = np.log((theta[doc] * like).sum(1) + 1e-300)
    return theta, np.add.reduceat(total, starts)


def proportions(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Each text's language proportions under its best penalised language set."""
    codes, text_starts = ngram_codes(texts)
    lengths = np.diff(np.append(text_starts, len(codes)))
    pieces = -(-lengths // PIECE_BYTES)
    doc = np.repeat(np.arange(len(texts)), pieces)
    starts = np.concatenate(([0], np.cumsum(pieces)[:-1]))
    cuts = text_starts[doc] + (np.arange(len(doc)) - starts[doc]) * PIECE_BYTES
    log_like = np.stack([np.add.reduceat(row[codes], cuts) for row in model.log_p], axis=1)
    like = np.exp((log_like - log_like.max(1, keepdims=True)).astype(np.float64))
    like = np.maximum(like, 1e-30)

    everything = np.ones((len(texts), len(model.languages)))
    theta, _ = fit_mixture(like, starts, doc, everything)
    rank = np.argsort(np.argsort(-theta, axis=1, kind="stable"), axis=1)
    best = np.full(len(texts), -np.inf)
    chosen = np.zeros_like(theta)
    for k in range(1, len(model.languages) + 1):
        found, fit = fit_mixture(like, starts, doc, (rank < k).astype(float))
        fit = fit - PENALTY * (k - 1) * np.log(pieces + 1)
        better = fit > best
        if not better.any():
            break
        chosen[better], best[better] = found[better], fit[better]
    return chosen


def holds_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def has_letter(text: Column) -> Column:
    @F.pandas_udf("boolean")
    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([holds_letter(t) for t in texts], dtype=bool)

    return look(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (its proportion) and languages (the set, largest first)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = [(UNDETERMINED, 0.0, [])] * len(texts)
        at = [i for i, t in enumerate(texts) if holds_letter(t)] if model.languages else []
        done = 0
        for block in blocks([texts.iloc[i] for i in at]):
            for row in proportions(block, model):
                order = [j for j in np.argsort(-row, kind="stable") if row[j] > 0]
                names = [model.languages[j] for j in order]
                out[at[done]] = (names[0], min(1.0, float(row[order[0]])), names)
                done += 1
        return pd.DataFrame(out, columns=["lang_pred", "score", "languages"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "languages")]
    return in_small_batches(docs).select(*kept, judge(F.col(text_col)).alias("_judged")).select(*kept, "_judged.*")


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language.

    A quarter of the documents, picked by a checksum of the id, is held out
    from learning and marked so.
    """
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = learn_languages(docs.where(fold != 2))
    judged = identify_languages(docs.select("doc_id", "text"), model)
    return judged.select(
        "doc_id",
        F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )
