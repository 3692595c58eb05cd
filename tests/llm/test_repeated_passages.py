"""Removal of repeated passages against a version that compares all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.repeated_passages import COVER, PERIOD, remove_repeats, repeated_strings


def brute_force(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[k:k + length] for t in raw for k in range(len(t) - length + 1))
    rows = []
    for t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        rows.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return rows


def mixed_texts(rng):
    """Texts that share passages of just under, exactly and over 200 bytes, near copies, and repetitive ones."""
    def prose(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared = [prose(n) for n in (150, 190, 200, 201, 230, 400, 900)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(shared) + prose(rng.randint(0, 300)) for _ in range(60)]
    base = prose(3000)
    texts += [base[:k] + "#" + base[k + 1:] for k in rng.choices(range(3000), k=12)]
    texts += [base[:1000] + base[500:1500], "x" * 199, "x" * 200, "x" * 201, "ab" * 400, "abc" * 66 + "ab", "x" * 150 + "y" * 300]
    return [*texts, texts[0], texts[0], None, "", "漢字" * 300, "one two " * 24 + "end", "one two " * 24 + "end", shared[2]]


@pytest.mark.parametrize("bucket_segments", [10_000, 3])
def test_removal_equals_brute_force(spark, bucket_segments):
    texts = mixed_texts(random.Random(11))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 200, bucket_segments).collect()}
    for k, want in enumerate(brute_force(texts)):
        assert got[k] == want, texts[k]


def test_the_cover_reaches_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [100, 131, 200, 255])
def test_suffix_sort_finds_all_repeats(length):
    rng = np.random.default_rng(length)
    raw = rng.integers(97, 99, 5000).astype(np.uint8)
    raw[3000:3000 + length] = raw[1003:1003 + length]
    raw[4000:4000 + length - 1] = raw[2002:2002 + length - 1]
    starts = np.arange(len(raw) - length + 1)
    strings = Counter(raw[k:k + length].tobytes() for k in starts)
    want = [strings[raw[k:k + length].tobytes()] > 1 for k in starts]
    assert repeated_strings(raw, starts, length).tolist() == want and any(want)


def test_odd_tables(spark):
    schema = "doc_id long, text string, digest int, found string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "z" * 250, 1, ""), (None, None, 1, ""), (7, "w" + "v" * 150, 1, ""), (7, "w" + "v" * 150, 1, "")]
    got = sorted((r.n_bytes, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0), (151, 0), (151, 0), (250, 250)]
