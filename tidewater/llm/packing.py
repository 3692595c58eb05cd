"""Pack tokenized documents into training sequences of fixed length.

Documents are dealt out in random groups, and each group is packed on its
own.  A document longer than a sequence fills whole sequences first.  What
remains is placed longest first, each piece into the first sequence with
room (first-fit decreasing).  A piece that fits nowhere is cut: it fills the
sequence with the most room, and its rest is placed like any other piece.  A
tournament tree over the free space of all sequences finds both in logarithmic
time.

A group gets as many whole sequences as its tokens fill, and for what is left
shorter ones, each a power of two long.  So no sequence needs padding.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_hash import text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

LENGTH = 1024
END_OF_TEXT = 0
# Tokens of one group: 16 MB.  Groups end here, so memory stays bounded.
GROUP_TOKENS = 4_000_000
# How byte-level vocabularies of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A longer run of white space exceeds what the look-ahead in PATTERN can take.
LONG_RUN = 100_000
# White space as PATTERN has it; Python's own counts four control characters more.
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]+")

PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"""


class Encoder:
    """Encoder from the contents of a rank file (base64 token and rank per line)."""

    def __init__(self, ranks: bytes):
        self.table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of `text`.  PATTERN takes a run of white space as one
        piece, but leaves its last character to a word that follows; long
        runs are cut out by that rule and encoded without the pattern."""
        if len(text) < LONG_RUN:
            return self.words.encode_ordinary(text)
        ids, done = [], 0
        for run in _SPACE_RUN.finditer(text):
            if run.end() - run.start() >= LONG_RUN:
                end = run.end() - (run.end() < len(text))
                ids += self.words.encode_ordinary(text[done:run.start()])
                ids += self.spaces.encode_ordinary(text[run.start():end])
                done = end
        return ids + self.words.encode_ordinary(text[done:])

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """The same vocabulary, for text that is all white space."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.table, special_tokens={})


class FirstFit:
    """Sequences of given lengths under a tournament tree that holds the
    largest free space of each subtree."""

    def __init__(self, lengths: list[int]):
        self.lengths = lengths
        self.leaves = 1 << max(0, len(lengths) - 1).bit_length()
        self.free = [0] * self.leaves + lengths + [0] * (self.leaves - len(lengths))
        for at in range(self.leaves - 1, 0, -1):
            self.free[at] = max(self.free[2 * at], self.free[2 * at + 1])

    def place(self, size: int) -> tuple[int, int, int]:
        """Put `size` into the first sequence with room, or as much of it as
        fits into the one with the most room: sequence, offset and size."""
        free, at = self.free, 1
        size = min(size, free[1])
        while at < self.leaves:
            at *= 2
            if free[at] < size:
                at += 1
        found = at - self.leaves
        offset = self.lengths[found] - free[at]
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
        return found, offset, size


def sequence_lengths(tokens: int, length: int) -> list[int]:
    """Lengths of the sequences that `tokens` fill: whole ones, then powers of two."""
    whole, left = divmod(tokens, length)
    return [length] * whole + [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]


def pack_lengths(lengths: list[int], length: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (document, start, size, sequence, offset) of documents with the
    given positive lengths, and the number of sequences."""
    pieces, rest, used = [], [], 0
    for doc, size in enumerate(lengths):
        whole = size // length
        pieces += [(doc, k * length, length, used + k, 0) for k in range(whole)]
        used += whole
        if size % length:
            rest.append((-(size % length), doc, whole * length))
    tree = FirstFit(sequence_lengths(-sum(size for size, _, _ in rest), length))
    heapq.heapify(rest)
    while rest:
        size, doc, start = heapq.heappop(rest)
        sequence, offset, placed = tree.place(-size)
        pieces.append((doc, start, placed, used + sequence, offset))
        if placed < -size:
            heapq.heappush(rest, (size + placed, doc, start + placed))
    return pieces, used + len(tree.lengths)


def _pack(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, group_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(ranks)
    first = TaskContext.get().partitionId() << 40
    ids: list = []
    tokens: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal first
        pieces, used = pack_lengths([len(t) for t in tokens], length)
        for at in range(0, len(pieces), 4096):
            part = pieces[at:at + 4096]
            doc, start, size, sequence, offset = map(list, zip(*part, strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                pa.array([tokens[d][s:s + n].tobytes() for d, s, n, _, _ in part], pa.binary()),
                pa.array([len(tokens[d]) for d in doc], pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
            ], names=[c.split()[0] for c in PIECES.split(", ")])
        first += used
        ids.clear()
        tokens.clear()

    held = 0
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            ids += batch.column(0).slice(at, len(texts)).to_pylist()
            for text in texts.to_pylist():
                tokens.append(np.array([*encoder.encode(text), END_OF_TEXT], dtype="<u4"))
                held += len(tokens[-1])
            if held >= group_tokens:
                yield from flush()
                held = 0
    if tokens:
        yield from flush()


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = LENGTH,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenize documents and pack them into sequences of `length` tokens.

    docs: ``doc_id`` (long) and ``text``; other columns are ignored.
    ranks_path: a byte-level rank file, readable where the session was
    started; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the
    sequence).  Every document ends with token 0.  The pieces of a sequence
    leave no gap, and it is `length` tokens long or a power of two.

    Defined cases: a null or empty text is the end token alone.  Repeated
    rows are packed as often as they occur.  Strings that look like special
    tokens are ordinary text.  An empty table gives an empty result.

    A spread over all partitions deals the documents out, so a group mixes
    all sources and a hot one can't fill a task.  A group ends at
    `group_tokens`; larger groups have fewer short sequences.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(lambda it: _pack(it, ranks.value, length, group_tokens), PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the whole documents table, with a checksum of their tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
