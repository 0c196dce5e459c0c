"""Ranked search against the score of every document. All texts are made up."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from staylens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def rank(docs, queries, best=10):
    held = [(k, Counter(terms(text))) for k, text in docs]
    n_documents, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    found = []
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & set(df)}
        scores = []
        for k, c in held:
            length = 10 + 90 * c.total() * n_documents // max(n_terms, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weight.items() if t in c)
            scores += [(-score, k is None, k)] if score else []
        found += [(item, place + 1, k, -score) for place, (score, _, k) in enumerate(sorted(scores)[:best])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    words = [pick.choice("abcdeé") + pick.choice("xyz'-Q") * pick.randint(0, 3) + str(k) for k in range(300)]
    made = [" ".join(pick.choices(words, weights=range(300, 0, -1), k=pick.choice([0, 3, 40, 200]))) for _ in range(600)]
    return [*made, *[made[5]] * 300, None, "", " .,- ", "Ünï-Code ünï", "x" * 700_000 + " a0 " + "b1 " * 300_000]


@pytest.mark.parametrize("trie_documents", [ranked_search.TRIE_DOCUMENTS, 100])
def test_ranks_match_brute_force(spark, texts, trie_documents):
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[9])]
    queries = [*((k, texts[k]) for k in range(0, 40, 3)), (100, None), (101, "unknownterm"), (102, "ünï"), (103, "b1")]
    frame = spark.createDataFrame([(k, text, "clash", 1) for k, text in docs], "doc_id long, text string, query string, id int")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = ranked_search.rank_documents(frame, asked, trie_documents=trie_documents).collect()
    assert sorted(map(tuple, found), key=str) == rank(docs, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0


def test_bounds_hold_for_every_branch():
    random = np.random.default_rng(0)
    held = [np.unique(random.integers(0, 30, 8)) for _ in range(400)]
    vectors = ranked_search.Vectors(
        np.concatenate(([0], np.cumsum([len(x) for x in held]))), np.concatenate(held), random.integers(1, 9, sum(map(len, held))), random.integers(10, 500, 400)
    )
    trie, weights = ranked_search._Trie(vectors), random.integers(0, 5000, (30, 6)).astype(float)
    starts, _ = trie.branches(0, 400, 0)
    assert len(starts) > 1
    for start, end, bound in zip(starts, [*starts[1:], 400], trie.bounds(starts, 400, weights), strict=True):
        assert (trie.scores(start, end, weights).max(axis=0) <= bound).all()
