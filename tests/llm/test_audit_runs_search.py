"""The filter audit, periodic runs and vector search against plain versions on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratemart.llm import periodic_runs, term_matrix, vector_search
from ratemart.llm.filter_audit import FILTERS, audit_filters

LONG = " ".join(f"word{i}" for i in range(60))
#: Null, empty and repeated texts, null ids and sources, repeated rows, capitals, marks.
DOCS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, None), (3, LONG, None), (4, None, "a"), (5, "", ""),
    (6, "la " * 70, "b"), (7, LONG + " #", "b"), (8, LONG.upper(), "b"), (9, "SHORT & loud\x0b\x1cx", "b"), (None, "été 日本", "a"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (2, 1, 0), (4, 0, 1), (6, None, 1), (99, 1, 1)]


def plain_audit(docs, labels):
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    first: dict[str, int] = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i or 10**9), i or 10**9)
    judged, seen = [], set()
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        later = first[text] != (i or 10**9) or text in seen
        seen |= set() if later else {text}
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), later)
        judged.append((source or "", {f for f, no in zip(FILTERS, fails, strict=True) if no}, i in good, i in toxic))
    rows, fallen = {}, {}
    for part in {j[0] for j in judged}:
        for order in itertools.permutations(FILTERS):
            left = [j for j in judged if j[0] == part]
            before = []
            for step, letter in enumerate(order, start=1):
                out = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                redundant = sum(letter in j[1] for j in before)
                before += out
                only = sum(j[1] == {letter} for j in judged if j[0] == part)
                rows[part, "".join(order), step] = (len(left), len(out), redundant, only, sum(j[2] for j in out), sum(j[3] for j in out))
                fallen[part, letter] = fallen.get((part, letter), 0) + len(out)
    return {(*k, *v, fallen[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_applying_the_filters_in_every_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, source string").withColumn("part", F.lit("other"))
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    got = [tuple(r) for r in audit_filters(docs.repartition(3), labels).collect()]
    assert len(got) == len(set(got)) == 3 * 120 * 5
    assert set(got) == plain_audit(DOCS, LABELS)


def test_audit_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_terms_are_equal_for_equal_words_of_all_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 40)
    texts = ["b a b", None, "c a", "a d d d " * 9, "", "e c b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    matrix = term_matrix.term_matrix(docs.withColumn("original", F.col("text"))).collect()
    assert len(matrix) > 1
    word_of: dict[int, str] = {}
    for shard in matrix:
        starts = memoryview(shard.starts).cast("q")
        terms, counts = memoryview(shard.terms).cast("q"), memoryview(shard.counts).cast("i")
        for i, row in enumerate(shard.rows):
            words = (row.original or "").split()
            entries = {terms[k]: counts[k] for k in range(starts[i], starts[i + 1])}
            assert sorted(entries.values()) == sorted(words.count(w) for w in set(words))
            # The words of a row are taken in order of their first use.
            for term, word in zip(entries, dict.fromkeys(words), strict=True):
                assert word_of.setdefault(term, word) == word and entries[term] == words.count(word)
    assert len(set(word_of.values())) == len(word_of) == 5


def plain_runs(words):
    found, n = [], len(words)
    for q in range(1, n):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            if j > i and len(part) >= max(6, 4 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    dice, rows = random.Random(3), [(1, None), (1, None), (2, ""), (None, "x " * 9), (3, "a\x1cb " * 3 + "é\n" * 7)]
    for i in range(400):
        words = [dice.choice("abc"[: dice.randint(1, 3)]) for _ in range(dice.randint(0, 20))]
        loop = words[: dice.randint(1, 6)]
        rows.append((i + 10, " ".join(words + loop * dice.randint(0, 8) + loop[:2] + words[:3])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit(0))
    got = sorted(periodic_runs.find_periodic_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.collapsed))
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] or 0)), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (row.doc_id, [tuple(r) for r in row.runs], row.n_runs) == (doc_id, runs, len(runs))
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (top or (None,) * 3)
        assert row.exponent_milli == (top and 1000 * top[1] // top[2])


@pytest.mark.parametrize("block_values", [1 << 24, 64])
def test_search_equals_comparing_all_vectors(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_search, "TILE", (2, 8))
    dice = random.Random(4)
    rows = [(i, [dice.choice([-0.5, 0.25, 1.0, 0.013]) for _ in range(3)]) for i in range(90)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(90, 130)]  # many ties
    odd = [(200, None), (202, [1.0, None, 2.0]), (204, [float("nan")] * 3), (206, [float("inf"), 0.0, 0.0]), (None, [9.0] * 3), (208, [2.0]), (210, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("score", F.lit(1))
    got = {tuple(r) for r in vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=7, block_values=block_values).collect()}
    single = [(i, [float(np.float32(x)) for x in v]) for i, v in rows] + [(208, [2.0, 0, 0]), (210, [0, 0, 0])]
    codes = [(i, [math.floor(64 * x) for x in v]) for i, v in single]
    want = set()
    for query, x in codes:
        if query % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in codes if i != query)
            want |= {(query, rank, i, -loss) for rank, (loss, i) in enumerate(scored[:7], start=1)}
    assert got == want


def test_search_with_few_large_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    ask = F.col("vec_id") % 2 == 0
    few = spark.createDataFrame([(0, [1e30, -1.0]), (1, [1e30, 1.0]), (2, [-1.0, 0.0])], schema)
    got = [(r.query_id, r.rank, r.vec_id) for r in vector_search.nearest_vectors(few, ask).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1), (0, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert vector_search.nearest_vectors(spark.createDataFrame([], schema), ask).count() == 0
    alone = spark.createDataFrame([(4, [1.0])], schema)
    assert vector_search.nearest_vectors(alone, ask).count() == 0
