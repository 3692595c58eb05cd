"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs with one word skipped, each
present or absent.  The trainer keeps a learning rate per coordinate and an
L1 penalty, so nearly all weights end at exactly zero.  What is left is a
short list of buckets and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_hash import NOT_ALPHANUMERIC, combine, hash_words, text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

BITS = 20
# Labelled documents that a fit uses at most: the ones with the smallest hash.
SAMPLE = 20_000


class Model(NamedTuple):
    """Non-zero weights by hash bucket (sorted), and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature buckets of each text of a null-free array."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    w, n = words.hashes, len(words.hashes)
    single = combine([w])
    pair = combine([w[:-1], w[1:]]) if n > 1 else w[:0]
    skip = combine([w[:-2], np.full(n - 2, 1, np.uint64), w[2:]]) if n > 2 else w[:0]
    mask = np.uint64((1 << BITS) - 1)
    return [np.unique(np.concatenate([single[a:b], pair[a:max(a, b - 1)], skip[a:max(a, b - 2)]]) & mask)
            for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
        l1: float = 20.0, l2: float = 1.0) -> Model:
    """FTRL-proximal over `rows` (feature buckets) in a seeded random order.
    Both labels weigh the same in total, however rare one is."""
    share = labels.mean() if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    always = np.array([1 << BITS])
    rows = [np.append(row, always).astype(np.int32) for row in rows]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs = z[at]
        w = (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zs) <= l1, 0.0, w)

    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            at = rows[k]
            w = weights(at)
            gradient = weight[k] * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k])
            before = n[at]
            n[at] = before + gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(before)) / alpha * w
    final = weights(slice(None))
    buckets = np.flatnonzero(final[:-1])
    return Model(buckets.astype(np.uint64), final[buckets], float(final[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, **settings: float) -> Model:
    """Fit on at most `sample` labelled documents.

    docs: ``doc_id`` and ``text``; labels: ``doc_id`` and ``label`` (0 or 1).
    The sample is the labelled ids with the smallest hash; it is drawn before
    any text is read, so only its texts move.  Features are made in Spark
    tasks.  The fit itself is sequential and runs in one task, on that
    bounded sample.

    Defined cases: null labels and ids, null texts, and labels without a
    document are left out; a repeated id counts as toxic if any label says
    so.  Without rows the model is empty and scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    hashed = F.arrow_udf(lambda texts: pa.array(
        [row.astype(np.int32) for _, part in text_slices(texts) for row in features(part)], pa.list_(pa.int32())), "array<int>")
    # At most `sample` pairs of an id and a label are broadcast.
    rows = (docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
            .select(hashed("text").alias("row"), F.col("label").cast("int"), F.xxhash64("doc_id", "text").alias("order")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in zip(
            batch.column(2).to_pylist(), (r.values.to_numpy() for r in batch.column(0)), batch.column(1).to_pylist(), strict=True)]
        if found:
            found.sort(key=lambda row: row[0])
            model = fit([row[1] for row in found], np.array([row[2] for row in found], dtype=float), **settings)
            yield pa.RecordBatch.from_arrays([pa.array([model.buckets.astype(np.int64).tolist()], pa.list_(pa.int64())),
                                              pa.array([model.weights.tolist()], pa.list_(pa.float64())),
                                              pa.array([model.intercept])], names=["buckets", "weights", "intercept"])

    fitted = rows.repartition(1).mapInArrow(run, "buckets array<long>, weights array<double>, intercept double").first()
    if fitted is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return Model(np.array(fitted.buckets, np.uint64), np.array(fitted.weights, float), fitted.intercept)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``: the probability that ``text`` is toxic.  A null or
    empty text gets the score of a text without known features; an input
    column named score is replaced."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS)
        table[held.value.buckets.astype(np.int64)] = held.value.weights
        sums = [table[row.astype(np.int64)].sum() for _, part in text_slices(texts) for row in features(part)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + held.value.intercept, -35, 35))))

    return docs.withColumn("score", F.arrow_udf(judge, "double")(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Scores of all documents, learned from the labels outside the held-out
    third (crc32 of the id's text leaves 1 modulo 3)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    model = train(docs, labels)
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
