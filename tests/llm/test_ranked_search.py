"""Ranked search against a version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.ranked_search import Postings, best_documents, search_documents


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, limit=10):
    counted = [(k, Counter(terms(t))) for k, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held_by = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:limit], 1)]
    return rows


@pytest.mark.parametrize("shard_terms", [4_000_000, 300])
def test_search_equals_brute_force(spark, shard_terms):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(12_000)] + ["É", "Ärger", "漢字"] * 20
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for k in range(400)]
    docs += [(k, docs[k % 7][1]) for k in range(400, 440)] + [(900, None), (901, ""), (902, "W3-w3,W3"), (None, "w3 w3 w3")]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for k in range(25)]
    items += [(50, None), (51, "nowhere"), (52, "w3 W3"), (52, "w3"), (53, docs[0][1])]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), 10, 500, shard_terms)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute_force(docs, items)))


def test_reading_stops_before_the_end_of_the_lists():
    n = 100_000
    falling = np.arange(n, 0, -1) ** 2
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            reads.append(np.size(key))
            return super().__getitem__(key)

    docs = np.concatenate([np.arange(n), np.arange(n)]).view(Watched)
    found, scores = best_documents(Postings(docs, np.concatenate([falling, falling]), np.array([0, n, 2 * n])),
                                   np.array([0, 1]), np.array([1, 2]), 3, 0)
    assert found[np.argsort(-scores)].tolist() == [0, 1, 2]
    assert sum(reads) < 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs, items).count() == 1
