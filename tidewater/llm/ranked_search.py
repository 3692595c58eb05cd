"""Ranked keyword search over all documents, exact to the last point.

Documents are read in shards.  A shard's postings list the documents of each
query term by impact, the points that the term gives them, highest first.
Every search reads its terms' lists from the top, all to the same depth, and
never looks a document up (the NRA algorithm).  What a document has scored so
far is its lower bound.  Its upper bound adds, for each list in which it
hasn't appeared, the impact reached there.  Reading goes on until no other
document can enter the best ones or tie with them, and their scores are final.

Each task carries its best documents from shard to shard, so later shards
start with a high bar.  Spark then ranks what the tasks return: at most
`limit` documents for each search and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.word_hash import NOT_ALPHANUMERIC, hash_words, text_slices
from tidewater.session import shared_dir, ship_package
from tidewater.sources.tables import read_table

# Characters of search text handled in one pass over the documents.
BLOCK_CHARS = 4_000_000
# Terms of the documents in one shard.
SHARD_TERMS = 4_000_000
# Entries read from each list at first; every further step reads four times as deep.
FIRST_DEPTH = 64

HITS = "search long, item_id long, doc_id long, score long"


class Searches(NamedTuple):
    """Searches whose terms are positions in `terms`, the sorted hashes of
    all their terms.  Search k has `places[k]`, each `times[k]` times."""

    items: list
    terms: np.ndarray
    places: list[np.ndarray]
    times: list[np.ndarray]


class Postings(NamedTuple):
    """Documents by term and falling impact; term t has `offsets[t]:offsets[t + 1]`."""

    docs: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray


def _plan(rows: list) -> Searches:
    texts = pa.array([r.text for r in rows], pa.large_string()).fill_null("")
    words = hash_words(texts, NOT_ALPHANUMERIC)
    terms = np.unique(words.hashes)
    found = [np.unique(np.searchsorted(terms, words.hashes[s:e]), return_counts=True)
             for s, e in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    return Searches([r.item_id for r in rows], terms, [p for p, _ in found], [n for _, n in found])


def _frequencies(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and text, term and frequency of every
    term of `terms` that a text holds."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    sizes = np.diff(words.offsets)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[place] == words.hashes
    doc = np.repeat(np.arange(len(texts)), sizes)[known]
    pairs, times = np.unique(doc * len(terms) + place[known], return_counts=True)
    return sizes, pairs // len(terms), pairs % len(terms), times


def _count(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with each term, then documents with any term, then terms."""
    total = np.zeros(len(terms) + 2, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            sizes, _, term, _ = _frequencies(texts, terms)
            total[:-2] += np.bincount(term, minlength=len(terms))
            total[-2:] += np.count_nonzero(sizes), sizes.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])


def best_documents(postings: Postings, places: np.ndarray, times: np.ndarray, limit: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the `limit` best of one search, ties
    at the last place included, with their scores.  Documents below `bar`
    points may be left out."""
    starts, ends = postings.offsets[places], postings.offsets[places + 1]
    depth = FIRST_DEPTH
    while True:
        stops = np.minimum(starts + depth, ends)
        sizes = stops - starts
        entries = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        docs = postings.docs[entries]
        # What the next entry of each list can give at most.
        reached = np.where(stops < ends, postings.impacts[np.minimum(stops, len(postings.impacts) - 1)], 0) * times
        lower = np.bincount(docs, postings.impacts[entries] * np.repeat(times, sizes)).astype(np.int64)
        read = np.flatnonzero(lower)
        lower = lower[read]
        upper = lower + reached.sum() - np.bincount(docs, np.repeat(reached, sizes)).astype(np.int64)[read]
        if len(lower) >= limit:
            bar = max(bar, np.partition(lower, -limit)[-limit])
        open_ = upper >= max(bar, 1)
        if reached.sum() < max(bar, 1) and np.array_equal(lower[open_], upper[open_]):
            return read[open_], lower[open_]
        depth *= 4


def _search(batches: Iterator[pa.RecordBatch], searches: Searches, weights: np.ndarray, n_docs: int, n_terms: int,
            limit: int, shard_terms: int) -> Iterator[pa.RecordBatch]:
    missing = np.iinfo(np.int64).max
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches.items)
    parts: list[tuple] = []
    docs = held = 0

    def finish_shard() -> None:
        ids, doc, term, impact = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort([-impact, term])
        postings = Postings(doc[order], impact[order], np.searchsorted(term[order], np.arange(len(searches.terms) + 1)))
        for k, (places, times) in enumerate(zip(searches.places, searches.times, strict=True)):
            old_ids, old_scores = best[k]
            if not len(places) or not len(postings.docs):
                continue
            bar = int(old_scores[-1]) if len(old_scores) >= limit else 0
            found, scores = best_documents(postings, places, times, limit, bar)
            new_ids, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            top = np.lexsort([new_ids, -scores])[:limit]
            best[k] = new_ids[top], scores[top]

    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            sizes, doc, term, times = _frequencies(texts, searches.terms)
            length = 25 + 75 * sizes.astype(np.int64) * n_docs // max(n_terms, 1)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            some = impact > 0
            ids = batch.column(0).slice(at, len(texts)).fill_null(missing).to_numpy()
            parts.append((ids, doc[some] + docs, term[some], impact[some]))
            docs, held = docs + len(texts), held + int(sizes.sum()) + len(texts)
            if held >= shard_terms:
                finish_shard()
                parts.clear()
                docs = held = 0
    if parts:
        finish_shard()
    for k, (ids, scores) in enumerate(best):
        if len(ids):
            yield pa.RecordBatch.from_arrays([
                pa.array([k] * len(ids), pa.int64()), pa.array([searches.items[k]] * len(ids), pa.int64()),
                pa.array(ids, mask=ids == missing), pa.array(scores)], names=["search", "item_id", "doc_id", "score"])


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list]:
    rows, held = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        held += len(row.text or "") + 1
        if held >= block_chars:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def search_documents(docs: DataFrame, items: DataFrame, limit: int = 10, block_chars: int = BLOCK_CHARS,
                     shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The `limit` best documents for each item, out of all documents.

    docs: ``doc_id`` (long) and ``text``.  items: ``item_id`` (long) and
    ``text``.  Other columns are ignored.  Terms are runs of ASCII letters
    and digits and of all characters beyond ASCII; A-Z count as a-z.

    A rare term weighs more, and repeats in a document or a long document
    raise and lower the score as in BM25, in whole numbers so that results
    are the same on every machine.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ``doc_id``.

    Defined cases: a null or empty text has no terms; such a document is
    never found and such an item finds nothing.  Every repeated row counts as
    a document, and every repeated item is a search of its own.  Documents
    without an id come last among equals.

    Items are a stated set of searches.  They pass through the driver in
    blocks of `block_chars` characters, and each block reads the documents twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = shared_dir(spark, "search-hits")
    spark.createDataFrame([], "block long, " + HITS).write.parquet(path)
    for block, rows in enumerate(_blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")), block_chars)):
        searches = _plan(rows)
        if not len(searches.terms):
            continue
        terms = spark.sparkContext.broadcast(searches.terms)
        counts = (docs.select("text").mapInArrow(lambda batches, terms=terms: _count(batches, terms.value), "place long, n long")
                  .groupBy("place").agg(F.sum("n").alias("n")).toArrow().sort_by("place").column("n").to_pylist())
        if not counts or not counts[-1]:
            break
        *held_by, n_docs, n_terms = counts
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by])
        plan = spark.sparkContext.broadcast((searches, weights, n_docs, n_terms, limit, shard_terms))
        hits = docs.mapInArrow(lambda batches, plan=plan: _search(batches, *plan.value), HITS)
        hits.select(F.lit(block).cast("long").alias("block"), "*").write.mode("append").parquet(path)
    order = Window.partitionBy("block", "search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
