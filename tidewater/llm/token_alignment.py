"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes, at different places.  Wherever tokens of
both end at the same byte, everything before that point aligns with nothing
after it, so these points cut a text into the smallest groups of tokens that
stand for the same bytes.

Groups are found by pointer jumping.  Every token points to the farthest
token to its right that it overlaps.  Doubling all pointers at once (each
takes over its target's pointer) reaches the last token of every group after
a number of steps that grows with the logarithm of the longest group.

`link_weights` adds how common each text's token pairs are in the whole
corpus.  The pairs that can occur are bounded by the two vocabularies, not by
the corpus; their counts reach the tasks in blocks of fixed size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.packing import Encoder
from tidewater.llm.word_hash import text_slices
from tidewater.session import shared_dir, ship_package
from tidewater.sources.tables import read_table

# Pair counts sent to the tasks at once: 50 MB.
BLOCK_PAIRS = 3_000_000
# Different pairs that a counting task holds before it passes them on.
HELD_PAIRS = 4_000_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, repeats binary"


class Vocabularies:
    """Both tokenizers, each with the bytes of its tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = Encoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(self.a.table.values()) + 1)
        for token, rank in self.a.table.items():
            self.a_bytes[rank] = token
        self.b_bytes = [self._piece(k) for k in range(self.b.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        numbers = [str(k) for k in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.printed = [n + mark for mark in ",|;" for n in numbers]

    def _piece(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text after a space; no tokens where a tokenizer
        doesn't give back the text."""
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            text = " " + text
            ranks = self.a.encode(text) if len(text) > 1 else []
            raw = text.encode()
            same = (b"".join(map(self.b_bytes.__getitem__, pieces)) == raw
                    and b"".join(map(self.a_bytes.__getitem__, ranks)) == raw)
            a.append(ranks if same else [])
            b.append(pieces if same else [])
        return a, b


class Alignment(NamedTuple):
    """`a_group` and `b_group` number the group of each token; `a_link` and
    `b_link` are the token positions of every overlapping pair."""

    a_group: np.ndarray
    b_group: np.ndarray
    a_link: np.ndarray
    b_link: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two cuts of the same bytes, given where their tokens end."""
    a_right = np.searchsorted(b_ends, a_ends)
    b_right = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends))
    # B's tokens come first.  Where tokens of both end, B's is the last of its group.
    last = a_ends[b_right] == b_ends
    points = np.concatenate([np.where(last, own, len(b_ends) + b_right), a_right])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    group = (np.cumsum(last) - 1)[points]
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    links = a_right - first + 1
    a_link = np.repeat(np.arange(len(a_ends)), links)
    b_link = np.arange(len(a_link)) - np.repeat(np.cumsum(links) - links - first, links)
    return Alignment(group[len(b_ends):], group[:len(b_ends)], a_link, b_link)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.array(sizes, dtype=np.int64))])


def _print_groups(words: Vocabularies, a: np.ndarray, b: np.ndarray, found: Alignment) -> list[str]:
    """Every token with the mark that follows it, group by group."""
    width = len(words.printed) // 3

    def marked(ids: np.ndarray, group: np.ndarray, mark: int) -> np.ndarray:
        return ids + width * np.where(np.append(group[1:] != group[:-1], True), mark, 0)

    order = np.argsort(np.concatenate([2 * found.a_group, 2 * found.b_group + 1]), kind="stable")
    tokens = np.concatenate([marked(a, found.a_group, 1), marked(b, found.b_group, 2)])[order]
    return list(map(words.printed.__getitem__, tokens.tolist()))


def _align_texts(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    words = Vocabularies(ranks, model)
    for batch in batches:
        for at, texts in text_slices(batch.column(1), 1 << 20):
            a_lists, b_lists = words.encode(texts.to_pylist())
            a_at, b_at = _offsets([len(x) for x in a_lists]), _offsets([len(x) for x in b_lists])
            a = np.fromiter((k for x in a_lists for k in x), np.int64, a_at[-1])
            b = np.fromiter((k for x in b_lists for k in x), np.int64, b_at[-1])
            n = len(texts)
            if len(a):
                found = align(np.cumsum(words.a_sizes[a]), np.cumsum(words.b_sizes[b]))
            else:
                found = Alignment(a, b, a, b)
            printed = _print_groups(words, a, b, found) if len(a) else []
            both = a_at + b_at
            doc = np.searchsorted(a_at, found.a_link, side="right") - 1
            n_links = np.bincount(doc, minlength=n)
            codes = a[found.a_link] << 32 | b[found.b_link]
            order = np.lexsort([codes, doc])
            codes, doc = codes[order], doc[order]
            new = np.flatnonzero(np.diff(codes, prepend=-1) | np.diff(doc, prepend=-1))
            repeats = np.diff(new, append=len(codes)).astype("<u4")
            pair_at = np.searchsorted(doc[new], np.arange(n + 1))
            # Steps between sorted pairs are small numbers, which compress well.
            pairs, first = codes[new], pair_at[:-1][np.diff(pair_at) > 0]
            steps = np.diff(pairs, prepend=0)
            steps[first] = pairs[first]
            steps = steps.astype("<u8")
            groups = _sums(np.diff(found.b_group, prepend=-1) > 0, b_at)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, n), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(groups),
                pa.array(n_links),
                pa.array(["".join(printed[s:e])[:-1] for s, e in zip(both[:-1], both[1:], strict=True)]),
                pa.array([steps[s:e].tobytes() for s, e in zip(pair_at[:-1], pair_at[1:], strict=True)], pa.binary()),
                pa.array([repeats[s:e].tobytes() for s, e in zip(pair_at[:-1], pair_at[1:], strict=True)], pa.binary()),
            ], names=[c.split()[0] for c in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level tokenizer A and a piece tokenizer B.

    docs: ``doc_id`` (long) and ``text``; other columns are ignored.
    ranks_path, model_path: A's rank file and B's model, readable where the
    session was started; by default byte_bpe_50k.tiktoken and
    piece_bpe_32k.model in the folder TOKENIZER_DIR.

    A encodes a space and the text, B the text, before which it puts a space
    itself.  Returns per row ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, of ``n_groups`` and of overlapping token pairs ``n_links``, and
    ``groups``: token ids as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` and
    ``repeats`` hold the different pairs for `link_weights`.

    Defined cases: a null or empty text has no tokens, nor has a text that a
    tokenizer doesn't reproduce (B reads U+2581 as a space).  Its numbers are
    0 and ``groups`` is empty.  Repeated rows and missing ids stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def sent(path: str | None, name: str):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return spark.sparkContext.broadcast(file.read())

    ranks, model = sent(ranks_path, "byte_bpe_50k.tiktoken"), sent(model_path, "piece_bpe_32k.model")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(lambda batches: _align_texts(batches, ranks.value, model.value), ALIGNED)


def _read_pairs(pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of several texts, and where each text's begin."""
    at = _offsets([len(p) // 8 for p in pairs.to_pylist()])
    total = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(pairs.to_pylist()), "<u8").astype(np.int64))])
    return total[1:] - np.repeat(total[at[:-1]], np.diff(at)), at


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each pair."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(_read_pairs(batch.column(0))[0], return_counts=True)
        both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(both)).astype(np.int64)
        pairs = both
        if len(pairs) >= HELD_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
            pairs, counts = pairs[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], known: np.ndarray, counts: np.ndarray,
           best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, at = _read_pairs(batch.column("pairs"))
        repeats = np.frombuffer(b"".join(batch.column("repeats").to_pylist()), "<u4").astype(np.int64)
        place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        repeats = np.where(known[place] == pairs, repeats, 0)
        for name, values in (("n_best", repeats * best[place]), ("count_sum", repeats * counts[place])):
            column = pa.array(batch.column(name).to_numpy() + _sums(values, at))
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch


def link_weights(aligned: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Add how common the linked token pairs of each text are.

    aligned: the columns of `align_tokens`, but ``groups`` may be missing.
    A pair's count is the number of rows that hold it.  Adds ``n_best``, the
    links whose count is the highest that their A token has with any B token
    (ties included), and ``count_sum``, the sum of the counts over all links.
    """
    spark = aligned.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = shared_dir(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    rows = written(aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}), "aligned")
    counts = rows.select("pairs").mapInArrow(_tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    token = F.shiftright("pair", 32)
    counts = written(counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(token))), "pair-counts")
    blocks = -(-counts.count() // block_pairs)
    for block in range(blocks):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast([part.column(k).to_numpy() for k in range(3)])
        rows = rows.mapInArrow(lambda batches, sent=sent: _weigh(batches, *sent.value), rows.schema)
        if block + 1 < blocks:
            rows = written(rows, "weighed")
    return rows.drop("pairs", "repeats")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of the whole documents table, with a digest of each text's groups."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "utf-8"), 256))
    weighed = link_weights(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
