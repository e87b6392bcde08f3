"""Corpus operators on small made-up documents, against plain versions of the same rules."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotwatch.llm import repeats, similar
from slotwatch.llm.language import identify_languages, learn_languages
from slotwatch.llm.leaks import build_index, find_leaks, leaks_in, search, terms, words
from slotwatch.llm.lines import drop_repeated_lines
from slotwatch.llm.packing import pack_documents, plan_sequences
from slotwatch.llm.repeats import drop_repeated_passages
from slotwatch.llm.similar import near_duplicates
from slotwatch.llm.tokens import WordEncoder
from slotwatch.llm.toxicity import learn_toxicity, score_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACES = " \t\n\x0b\x0c\r"


def prose(seed, n, letters="abcdefgh"):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


def rows():
    """Copies, near copies, shared lines, and odd rows: null, blank, repeated and very long."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    common = "This line stands in many documents."
    texts = [base, base, " ".join(near), base.upper(), prose(2, 40), prose(3, 3), None, "", " \n\t", "12 34"]
    texts += [f"{prose(k, 30)}\n  {common.upper() if k % 2 else common}\n{prose(k + 50, 5)}" for k in range(10, 15)]
    texts += ["x" * 700, "ab " * 150, prose(4, 4000), prose(5, 60) + base[:250] + "é", "ß" + base[:250]]
    out = [(i, t, None if i == 4 else "xx", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, None), (3, prose(6, 30), None, None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_lines_match_plain_counting(docs, nothing):
    def key(line):
        line = line.strip(SPACES)
        return line.encode().lower() if len(line) >= 20 else None

    found = defaultdict(set)
    for i, text, *_ in rows():
        for line in (text or "").split("\n"):
            found[key(line)].add(-1 if i is None else i)
    expected = Counter()
    for i, text, *_ in rows():
        lines = (text or "").split("\n")
        own = -1 if i is None else i
        kept = [x for x in lines if key(x) is None or len(found[key(x)]) < 3 or max(found[key(x)]) == own]
        expected[i, text if kept == lines else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    clashing = docs.selectExpr("*", "1 as n_lines")
    got = drop_repeated_lines(clashing).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == expected
    assert any(r.n_dropped for r in got)
    assert drop_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("cell", [similar.CELL, 100])
def test_near_duplicates_match_all_pairs(docs, nothing, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL", cell)

    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    own = [(i, shingles(t)) for i, t, *_ in rows()]
    group = list(range(len(own)))
    for a, b in itertools.combinations(range(len(own)), 2):
        both = len(own[a][1] & own[b][1])
        if both and 100 * both >= 80 * len(own[a][1] | own[b][1]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(i for (i, _), h in zip(own, group) if h == g and i is not None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, s), g in zip(own, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_passages_match_plain_search(docs, nothing, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    data = [(i, (t or "").encode()) for i, t, *_ in rows()]
    seen = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i, bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    got = drop_repeated_passages(docs).select("doc_id", "kept").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == expected
    assert drop_repeated_passages(nothing).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    docs = spark.createDataFrame([(1, "x" * 250, "a", "b"), (2, "y" + "x" * 230, "c", "d")], "doc_id long, text string, h string, i string")
    got = sorted((r.doc_id, r.h, r.i, bytes(r.kept)) for r in drop_repeated_passages(docs).collect())
    assert got == [(1, "a", "b", b""), (2, "c", "d", b"y")]


def test_special_tokens_in_texts_are_those_of_the_tokenizer():
    plain, words = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER)
    special = next(iter(plain.get_added_tokens_decoder().values())).content
    for text in (f"a b{special}c d", f"{special}", f"one {special} two, {special}", "one two"):
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs, nothing):
    room = 256
    got = pack_documents(docs, TOKENIZER, room).toPandas()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for i, text, *_ in rows():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
        for piece, (a, b) in enumerate(itertools.pairwise(cuts)):
            expected[i, piece, a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    ids = [None if np.isnan(i) else int(i) for i in got["doc_id"].astype(float)]
    assert Counter(zip(ids, got["piece"], got["start"], got["ids_crc32"])) == expected
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= room
    assert pack_documents(nothing, TOKENIZER).count() == 0


def test_plans_are_no_worse_than_best_fit_needs():
    # three of each fit exactly; best fit by falling size would waste room
    counts = {600: 30, 400: 30, 1048: 30}
    plan = plan_sequences(counts, 2048)
    held = Counter()
    for chosen, times in plan:
        assert sum(chosen) <= 2048
        held.update({x: n * times for x, n in Counter(chosen).items()})
    assert held == counts and sum(n for _, n in plan) == 30
    assert plan_sequences({}, 2048) == []


def test_plans_join_long_pieces_with_short_ones():
    rnd = random.Random(5)
    # many lengths, short ones more often; together they can fill every sequence
    counts = {x: 300 * rnd.randint(1, 1 + 2000 // x) for x in range(2, 513)}
    plan = plan_sequences(counts, 512)
    held = Counter()
    for chosen, times in plan:
        assert sum(chosen) <= 512
        held.update({x: n * times for x, n in Counter(chosen).items()})
    assert held == counts
    assert sum(n for _, n in plan) <= 1.0002 * sum(x * n for x, n in counts.items()) / 512
    # longest first, each where it fits best, takes 1480
    few = plan_sequences({701: 900, 500: 500, 333: 1000, 1200: 800, 900: 700}, 2048)
    assert sum(n for _, n in few) < 1450


def test_search_finds_what_plain_scoring_finds():
    index = build_index([(k, prose(k, 30, "abc")) for k in range(150)] + [(900, None), (901, "lone")])
    for k in range(20):
        query = set(terms(words(prose(k, 25, "abc") + " " + prose(k + 7, 25, "abc"))))
        scores = defaultdict(float)
        for term in query & index.postings.keys():
            for piece, share in zip(*index.postings[term][:2]):
                scores[int(piece)] += share
        for threshold in (0.02, 0.1, 0.4):
            expected = {p for p, s in scores.items() if s >= threshold}
            assert {int(p) for p, _ in search(index, query, threshold)} == expected


def test_leaks_need_question_and_answer(spark, nothing):
    question, answer = prose(20, 30) + ".", prose(21, 12) + "."
    items = spark.createDataFrame([(1, f"{question}\n{answer}"), (2, None), (3, "")], "item_id long, text string")
    texts = [
        f"{prose(22, 300)} {question.upper()}  {answer} {prose(23, 300)}",
        f"{prose(24, 50)} {question} {prose(25, 50)}",
        prose(26, 100),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, items).collect()}
    assert found == {0: [1], 1: [], 2: [], 3: [], 4: []}
    assert find_leaks(docs, items.limit(0)).selectExpr("max(size(leaks))").first()[0] == 0
    assert find_leaks(nothing, items).count() == 0


def test_short_answers_count_close_to_their_question():
    question = prose(30, 20)
    index = build_index([(1, f"{question}? Paris."), (2, f"Who? {prose(31, 20)}.")])
    texts = {
        f"{prose(32, 90)} {question}? Answer: Paris. {prose(33, 90)}": [1],
        f"{question}? It is, as many people know, Paris.": [1],
        f"{question}? {prose(34, 60)} Paris": [],
        f"{question}? {prose(34, 60)}": [],
        f"Paris {prose(35, 60)}": [],
        f"Who? Well: {prose(31, 20)}.": [2],
    }
    assert {t: [x[0] for x in leaks_in(t, index, 0.4, 0.5)] for t in texts} == texts


def test_languages_and_mixtures(spark, nothing):
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    known = [(k, prose(k, 80, s), lang) for k, (lang, s) in enumerate(list(letters.items()) * 20)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = [prose(900, 90, letters["bb"]), prose(901, 90, letters["aa"]) + " " + prose(902, 40, letters["cc"]), None, "", "1 2 ½ ²"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = [r.languages for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got == [["bb"], ["aa", "cc"], [], [], []]
    untaught = identify_languages(docs, learn_languages(nothing)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in untaught] == ["und"]


def test_toxicity_on_texts_not_seen(spark, nothing):
    def text(k, bad):
        own = prose(k, 60).split()
        return " ".join([*own[:30], *(["nastyword", "vileword"] if bad else []), *own[30:]])

    known = spark.createDataFrame([(text(k, k % 3 == 0), int(k % 3 == 0)) for k in range(300)], "text string, toxic int")
    model = learn_toxicity(known)
    new = [(k, text(k + 1000, k % 2 == 0)) for k in range(40)] + [(98, None), (99, "")]
    got = score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    scores = {r.doc_id: r.toxicity for r in got}
    assert min(scores[k] for k in range(0, 40, 2)) > 0.7 > max(scores[k] for k in range(1, 40, 2))
    assert scores[98] == scores[99] < 0.5
    assert learn_toxicity(known.limit(0)).bias == 0.0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, prose(2, 40))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns, name
        ids.append({r.doc_id for r in left.collect()})
    assert ids[0] == {r[0] for r in rows()} - {6, 7, 8, 9}
    # the copies' only line stays in the last of them, which is similar to document 2
    assert not {0, 1} & ids[2] and {2, 5, 10, 14, 17} <= ids[2]
    assert ids[2] - ids[3] == {4}
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == ids[3]


def test_documents_stay_where_no_language_is_named(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unnamed, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in rows() if r[1] and re.search("[A-Za-z]", r[1]))


def test_different_texts_of_one_id_stay(spark):
    first, second = prose(60, 80), prose(61, 80)
    texts = [(1, first), (1, second), (1, first), (2, second + " more"), (3, prose(62, 80)), (3, ""), (3, None), (None, first)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts], COLUMNS)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([*texts[:2], *texts[4:]])
