"""Ranked lexical search against a plain scoring of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import lexical_search
from panelspark.llm.lexical_search import Postings, best_in_block, rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(items, docs, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + (50 * c.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(df):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect())


@pytest.mark.parametrize("query_bytes", [1 << 20, 40])
def test_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 100)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "日本", "x-y", "THE"]
    def text(n):
        return " ".join(words[min(int(draw.expovariate(0.03)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 80))) for i in range(700)] + [(i, "the same w1 w2 w3 text") for i in range(700, 800)]
    items = [(i, text(25)) for i in range(12)] + [(20, "w1 w2 w3"), (21, "nothing here"), (22, None), (23, "")]
    got = rank_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 20, query_bytes=query_bytes)
    assert found(got) == expected(items, docs, 20)


def test_intervals_find_what_a_full_sum_finds():
    draw = np.random.default_rng(3)
    for n_docs in (1, 2, 50, 700):
        held = draw.random((6, n_docs)) < draw.random((6, 1))
        term, doc = np.nonzero(held)
        impact = draw.integers(1, 9, len(term))
        postings = Postings(term, doc, impact, 6, n_docs)
        full = np.zeros(n_docs, np.int64)
        np.add.at(full, doc, impact)
        docs, scores = best_in_block(postings, np.arange(6), 10, 1)
        tenth = np.sort(full)[::-1][:10].min()
        want = np.flatnonzero((full >= max(tenth, 1)))
        assert sorted(docs.tolist()) == want.tolist() and (full[docs] == scores).all()


def test_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "word1 word4 Other", "x"), (1, "word1 word4 Other", "x"), (None, "word1", "x"), (2, "日本 naïve", "x")], "item_id long, text string, score string")
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(rank_documents(items, odd_docs, 5)) == expected([(1, "word1 word4 Other"), (2, "日本 naïve")], rows, 5)
    assert rank_documents(items, odd_docs.limit(0), 5).count() == 0
    assert rank_documents(items.limit(0), odd_docs, 5).count() == 0
