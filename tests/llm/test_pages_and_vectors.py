"""Page filter, fixity audit and neighbour search on small made-up inputs."""

import math

import numpy as np
import pytest

from slotwatch.llm.fixity import audit, build_tree, hash_records
from slotwatch.llm.neighbours import nearest
from slotwatch.llm.sites import judge_pages

PAGES = "page_id long, url string, html string, trust string"
RULES = "host string, path string, verdict string"


def test_pages_follow_rules_then_links(spark):
    rules = spark.createDataFrame(
        [("good.org", "/", "allow"), ("spam.biz", "/", "block"), ("spam.biz", "/ok/", "allow")], RULES
    )
    pages = [
        (1, "http://good.org/x", '<a href="http://Liked.io/a">liked</a>', "x"),
        (2, "HTTPS://WWW.Spam.Biz/Buy?x=1", None, None),
        (3, "http://spam.biz/ok/1", "", None),
        (4, "http://fan.io", "<a href='//spam.biz/'>deal</a>", None),
        (5, "http://spam.biz/a#b", "", None),
        (6, "http://spam.biz/b", "", None),
        (6, "http://spam.biz/b", "", None),
        (7, "http://liked.io/", None, None),
        (8, None, '<a href="http://spam.biz/">', None),
        (9, "no scheme", None, None),
        (10, "http://notgood.org/x", None, None),
    ]
    got = judge_pages(spark.createDataFrame(pages, PAGES), rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.page_id != 6) == [
        (1, "good.org", "/x", "good.org/", "allow"),
        (2, "www.spam.biz", "/Buy", "spam.biz/", "block"),
        (3, "spam.biz", "/ok/1", "spam.biz/ok/", "allow"),
        (4, "fan.io", "", None, "block"),
        (5, "spam.biz", "/a", "spam.biz/", "block"),
        (7, "liked.io", "/", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "", "", None, "allow"),
        (10, "notgood.org", "/x", None, "allow"),
    ]
    assert [r.verdict for r in got if r.page_id == 6] == ["block", "block"]
    standing = {r.host: (r.trust, r.distrust) for r in got}
    assert standing["liked.io"][0] > 0 == standing["liked.io"][1]
    assert standing["fan.io"][1] > 0.05 and standing["notgood.org"] == (0, 0)


def test_hosts_that_link_to_a_blocked_one_are_blocked_however_many(spark):
    rules = spark.createDataFrame([("spam.biz", "/", "block"), ("good.org", "/", "allow")], RULES)
    link = "<a href='http://%s/'>x</a>"
    pages = [(k, f"http://fan{k}.io/", link % "spam.biz", None) for k in range(40)]
    pages += [(100 + k, f"http://reader{k}.io/", link % "good.org", None) for k in range(40)]
    pages += [(200, "http://spam.biz/", None, None), (201, "http://good.org/", link % "liked.io", None)]
    pages += [(202, "http://liked.io/", None, None)]
    got = judge_pages(spark.createDataFrame(pages, PAGES), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(40), 200}


def test_pages_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.io/", None, None)], PAGES)
    no_rules = spark.createDataFrame([], RULES)
    assert [r.verdict for r in judge_pages(pages, no_rules).collect()] == ["allow"]
    assert judge_pages(pages.limit(0), no_rules).count() == 0


def test_audit_finds_each_damaged_record(spark):
    kinds = "file string, offset long, record binary, note string"
    far = 3 << 30
    left = [("a", k * 700_000, b"record %d" % k, "l") for k in range(40)]
    left += [("b", 0, None, None), ("b", far, b"far away", None), ("c", 5, b"only here", None), (None, 1, b"x", None)]
    right = [row for row in left if row[:2] not in {("a", 2_100_000), ("c", 5), ("a", 7_000_000)}]
    right += [("a", 7_000_000, b"record 1O", None), ("b", 9, b"only there", None), right[0]]

    def tree(rows):
        return build_tree(hash_records(spark.createDataFrame(rows, kinds)))

    whole = tree(left)
    found = audit(whole, tree(right)).select("file", "offset", "status", "left_length", "right_length").collect()
    assert sorted(map(tuple, found)) == [
        ("a", 2_100_000, "missing right", 8, None),
        ("a", 7_000_000, "changed", 9, 9),
        ("b", 9, "missing left", None, 10),
        ("c", 5, "missing right", 9, None),
    ]
    assert audit(whole, tree(left[::-1] + left[:3])).count() == 0
    assert audit(tree([]), tree([])).count() == 0


def test_intact_records_that_share_an_offset_are_no_damage(spark):
    rows = [("a", 0, b"one"), ("a", 0, b"two"), ("a", 9, b"three")]
    trees = [
        build_tree(hash_records(spark.createDataFrame(own, "file string, offset long, record binary")))
        for own in (rows, [*rows[:2], ("a", 9, b"thr3e")])
    ]
    assert [(r.offset, r.status) for r in audit(*trees).collect()] == [(9, "changed")]


def test_pages_may_have_a_column_named_rules(spark):
    pages = spark.createDataFrame([("http://a.io/x", None, "mine")], "url string, html string, rules string")
    [page] = judge_pages(pages, spark.createDataFrame([("a.io", "/", "block")], RULES)).collect()
    assert (page.rules, page.rule, page.verdict) == ("mine", "a.io/", "block")


def plain_nearest(rows, k):
    own = [(i, np.array(v)) for i, v in rows]
    for q, query in own:
        if q % 50 == 0:
            scores = [(-float(v @ query / np.linalg.norm(v) / np.linalg.norm(query)), i) for i, v in own if i != q]
            for rank, (score, i) in enumerate(sorted((round(s, 12), i) for s, i in scores)[:k], 1):
                yield q, rank, i, -score


@pytest.mark.parametrize(("size", "recall"), [(3, 1.0), (150, 1.0), (4000, 0.9)])
def test_neighbours_match_full_search(spark, size, recall):
    rnd = np.random.default_rng(size)
    centres = rnd.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + rnd.normal(size=24)).tolist()) for i in range(size)]
    if size > 100:
        rows[101:104] = [(i, rows[100][1]) for i in (101, 102, 103)]  # ties
    odd = [None, [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] * 24, [None] + [1.0] * 23, [1.0]]
    odd = [(size + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1]), rows[1]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    expected = {(q, i): (rank, score) for q, rank, i, score in plain_nearest(rows, 5)}
    assert len(got) == len(expected)
    found = [r for r in got if (r.query_id, r.vec_id) in expected]
    assert len(found) >= recall * len(expected)
    assert all(math.isclose(r.score, expected[r.query_id, r.vec_id][1], abs_tol=1e-9) for r in found)
    if recall == 1:
        assert all(r["rank"] == expected[r.query_id, r.vec_id][0] for r in found)


def test_copies_leave_room_for_other_neighbours(spark):
    rnd = np.random.default_rng(7)

    def beside(vector, cosine):
        own = rnd.normal(size=24)
        own -= own @ vector * vector
        return cosine * vector + math.sqrt(1 - cosine**2) * own / np.linalg.norm(own)

    axis = np.eye(24)[0]
    copied = beside(axis, 0.5)
    # a third are copies of one vector; each query has five others slightly nearer than it
    rows = {i: copied if i % 3 == 1 else beside(axis, rnd.uniform(-0.4, 0.4)) for i in range(3000)}
    for q in range(0, 3000, 50):
        rows[q] = beside(copied, 0.9)
        rows.update({q + n: beside(rows[q], 0.905) for n in range(1, 6)})
    rows = [(i, v.tolist()) for i, v in rows.items()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = {(r.query_id, r.vec_id) for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    expected = {(q, i) for q, _, i, _ in plain_nearest(rows, 5)}
    assert len(got) == len(expected)
    assert len(got & expected) >= 0.9 * len(expected)


def test_no_vectors_no_neighbours(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest(vectors, vectors).count() == 0
