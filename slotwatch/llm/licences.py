"""Finds licence notices in documents through a positional index of rare words.

A licence template is a phrase whose words must stand at fixed distances from
each other. Every document is read once and reduced to the licence words in it
with their positions. How many documents hold each word tells how rare it is.
Templates are posted under their words, rarest first: a word of a document
names the places where a template would have to start, and a template is found
where the places named by all of its words agree. Since the rarest words are
looked up first, almost nothing is left to verify for the others.

Everything is DataFrame operations within a row, whatever a word's frequency.

Defined cases: null and empty texts have no words, no labels and a score of 0;
repeated rows are each judged; a notice that stands twice counts twice; other
columns than the id and the text play no part.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.sites import lower
from slotwatch.llm.storage import read_table, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``phrase`` has words in lower case; ``*`` stands for any one word."""

    label: str
    phrase: str

    def words(self) -> list[tuple[int, str]]:
        return [(at, word) for at, word in enumerate(self.phrase.split()) if word != "*"]


#: Names of licences, each found wherever it stands.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Versions, relatives and sentences from the licences' own texts.
NOTICES = (
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "creative commons attribution"),
    Template("cc0", "cc0 1 0 universal"),
    Template("mit", "permission * hereby granted free * charge * * person obtaining"),
    Template("bsd", "bsd license"),
    Template("bsd", "redistribution * use * source * binary forms"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("unlicense", "free * unencumbered software released"),
)
#: A match is one number: the template's number above these bits, the place below.
PLACE_BITS = 40


def licence_words(docs: DataFrame, templates: tuple[Template, ...], id_col: str, text_col: str) -> DataFrame:
    """Rows (id, n_words, hits): each document's licence words (at, word) in order."""
    vocabulary = sorted({word for t in templates for _, word in t.words()})
    text = lower(F.coalesce(F.col(text_col), F.lit("")))
    # the text's ends may leave an empty string
    words = docs.select(id_col, F.array_remove(F.split(text, BETWEEN_WORDS), "").alias("words"))
    hit = lambda word, at: F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word")))
    return words.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(F.transform("words", hit)).alias("hits"),
    )


def rarity(hits: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word that occurs."""
    words = hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
    holders = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    documents = hits.count()
    return {word: math.log(1 + documents / n) for word, n in holders.items()}


def posted(templates: tuple[Template, ...], idf: dict[str, float]) -> list[dict[str, list[int]]]:
    """For each turn the words to look up, with what to add to a word's position.

    In the first turn every template stands under its rarest word, in the next
    one under its second rarest, and so on; those with fewer words than the
    longest begin again.
    """
    orders = [sorted(t.words(), key=lambda w: -idf.get(w[1], math.inf)) for t in templates]
    turns = []
    for turn in range(max(map(len, orders))):
        index: dict[str, list[int]] = {}
        for number, order in enumerate(orders):
            at, word = order[turn % len(order)]
            index.setdefault(word, []).append((number << PLACE_BITS) - at)
        turns.append(index)
    return turns


def longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def named_places(hits: Column, index: dict[str, list[int]]) -> Column:
    """The matches that a document's words ask for in one turn."""
    postings = F.create_map(*[x for word, starts in index.items() for x in (F.lit(word), longs(starts))])
    asked = lambda hit: F.transform(
        F.coalesce(F.try_element_at(postings, hit["word"]), longs([])), lambda start: start + hit["at"]
    )
    return F.flatten(F.transform(hits, asked))


def scan_licences(
    docs: DataFrame,
    names: tuple[Template, ...] = NAMES,
    notices: tuple[Template, ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence names and notices of every document.

    Rows (id, n_words, n_base, first_word, last_word, base_labels, labels,
    score). ``n_base`` counts the places of ``names``, ``first_word`` and
    ``last_word`` are the first and last of them as word numbers from 0, null
    without any; ``labels`` also has those of ``notices``. Labels are distinct,
    in order and joined by commas. The score is the strength of the rarest
    match, 0 without one.
    """
    templates = (*names, *notices)
    hits = stored(licence_words(docs, templates, id_col, text_col), "licence-words")
    idf = rarity(hits)
    matches = None
    for index in posted(templates, idf):
        places = named_places(F.col("hits"), index)
        matches = places if matches is None else F.array_intersect(matches, places)
    weights = [sum(idf.get(word, 0.0) for _, word in t.words()) for t in templates]
    label = F.array(*[F.lit(t.label) for t in templates])
    strength = F.array(*[F.lit(w / (1 + w)) for w in weights])

    number = lambda match: F.shiftright(match, PLACE_BITS).cast("int")
    start = lambda match: match.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: label[number(m)]))), ",")
    found = hits.select(id_col, "n_words", matches.alias("found"))
    found = found.withColumn("base", F.filter("found", lambda m: m < len(names) << PLACE_BITS))
    return found.select(
        id_col,
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", start)).alias("first_word"),
        F.array_max(F.transform("base", start)).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: strength[number(m)])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of the documents table."""
    return scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
