"""Find benchmark passages in documents, edited copies included.

Passages are compared as sequences of words.  The CGK embedding turns a
sequence into a longer one by a random walk: at each step it emits the
current word, and a random bit that depends on step and word says whether
to move on.  Sequences at a small edit distance stay together on most steps,
so edit distance becomes Hamming distance.  Sampling a few steps of the walk
gives a key that close windows are likely to share, and several independent
walks bring recall to its target.

Windows are sized to the items.  Documents are cut at every few words and
items at every word, so that a copied passage always has aligned windows,
wherever it stands.  Short items get short windows at every word of the
documents, and more walks, as one edit touches most of their windows.  A
shared key is only a candidate: the exact edit distance between item and
document decides.

An item so short that no edit is allowed is looked up by one hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_hash import NOT_ALPHANUMERIC, Words, combine, hash_words, mix, text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table


class Walks(NamedTuple):
    """How windows get their keys: the steps of a walk for each window size (a
    walk of n steps reads n / 2 words), the steps sampled from it, the number
    of walks, and the words from one window of a document to the next."""

    sizes: tuple[int, ...]
    sampled: int
    walks: int
    stride: int


LONG = Walks((10, 20, 40), 5, 4, 4)
SHORT = Walks((6,), 4, 6, 1)
# Items with fewer words use SHORT.
LONG_WORDS = 14
# Items with fewer words are found by exact copies only.
MIN_WORDS = 5
# Benchmark characters that one pass holds; more take further passes.
BLOCK_CHARS = 20_000_000

# Scripts that put no spaces between words, and marks and symbols beyond ASCII.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
_MARKS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"

HITS = "doc_id long, item_id long, start long, end long, distance long, item_words long"


class Keys(NamedTuple):
    """Window keys (sorted) with item number and word offset, and the window sizes in use."""

    walks: Walks
    sizes: tuple[int, ...]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class Index(NamedTuple):
    """Words and ids of the items, and their window keys.
    `short` has the items under MIN_WORDS words: ids by hash, for each length."""

    words: list[np.ndarray]
    ids: list
    tables: list[Keys]
    short: dict[int, dict[int, list]]


def cut_words(texts: pa.Array) -> Words:
    """Words of a null-free large_string array.  In scripts without spaces
    between words, each character counts as one."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, _MARKS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
    return hash_words(texts, NOT_ALPHANUMERIC)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each `size` words in a row."""
    n = max(0, len(hashes) - size + 1)
    return combine([hashes[k:k + n] for k in range(size)])


def window_keys(hashes: np.ndarray, ends: np.ndarray, starts: np.ndarray, walks: Walks, sizes: tuple[int, ...]) -> np.ndarray:
    """Keys (sizes x walks x windows) of the windows that begin at `starts`.
    `ends` is where each window's text ends; beyond it the walk reads 0."""
    rng = np.random.default_rng(5)
    padded = np.append(hashes, np.uint64(0))
    out = np.empty((len(sizes), walks.walks, len(starts)), dtype=np.uint64)
    for walk in range(walks.walks):
        sampled = [set(rng.choice(size, walks.sampled, replace=False).tolist()) for size in walks.sizes]
        factors = rng.integers(0, 2**63, walks.sizes[-1], dtype=np.uint64) | np.uint64(1)
        sums = [np.full(len(starts), 1 + walk * len(walks.sizes) + k, dtype=np.uint64) for k in range(len(walks.sizes))]
        at = starts.astype(np.int64)
        for step in range(max(sizes)):
            word = padded[np.where(at < ends, at, len(hashes))]
            turned = word * factors[step]
            for k, chosen in enumerate(sampled):
                if step in chosen and walks.sizes[k] in sizes:
                    sums[k] = (sums[k] ^ turned) * np.uint64(0x9E3779B97F4A7C15)
            at += (turned >> np.uint64(63)).astype(np.int64)
        for row, size in enumerate(sizes):
            out[row, walk] = mix(sums[walks.sizes.index(size)])
    return out


def build_index(items: list[tuple]) -> Index:
    """Index (id, text) pairs; items without words are left out."""
    kept, ids = [], []
    short: dict[int, dict[int, list]] = {}
    for at, texts in text_slices(pa.array([text or "" for _, text in items], pa.large_string())):
        words = cut_words(texts)
        for k, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
            if b - a >= MIN_WORDS:
                kept.append(words.hashes[a:b])
                ids.append(items[at + k][0])
            elif b > a:
                key = int(runs(words.hashes[a:b], b - a)[0])
                short.setdefault(int(b - a), {}).setdefault(key, []).append(items[at + k][0])
    tables = [index_windows(kept, numbers, walks) for walks, numbers in (
        (SHORT, [k for k, item in enumerate(kept) if len(item) < LONG_WORDS]),
        (LONG, [k for k, item in enumerate(kept) if len(item) >= LONG_WORDS])) if numbers]
    return Index(kept, ids, tables, short)


def index_windows(items: list[np.ndarray], numbers: list[int], walks: Walks) -> Keys:
    """Window keys of the items with the given numbers."""
    keys, owners, offsets, used = [], [], [], set()
    for number in numbers:
        item = items[number]
        # The longest walk that, on average, reads half of the item or less.
        size = max((s for s in walks.sizes if s <= len(item)), default=walks.sizes[0])
        used.add(size)
        starts = np.arange(max(walks.stride, len(item) - size // 2))
        found = window_keys(item, np.full(len(starts), len(item)), starts, walks, (size,))[0]
        keys.append(found.ravel())
        offsets.append(np.tile(starts, walks.walks))
        owners.append(np.full(found.size, number))
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    return Keys(walks, tuple(sorted(used)), key[order], np.concatenate(owners)[order], np.concatenate(offsets)[order])


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance between `item` and any part of `text`, and
    where that part starts and ends."""
    columns = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, dtype=np.int64), columns.copy()
    for word in item:
        change = cost[:-1] + (text != word)
        drop = cost + 1
        best = drop.copy()
        best[1:] = np.minimum(drop[1:], change)
        source = begin.copy()
        source[1:] = np.where(change <= drop[1:], begin[:-1], begin[1:])
        # Extra words of the text: carry the best cost so far along the row.
        ahead = best - columns
        low = np.minimum.accumulate(ahead)
        origin = np.maximum.accumulate(np.where(ahead == low, columns, 0))
        cost, begin = low + columns, source[origin]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


def _light(keys: np.ndarray) -> np.ndarray:
    """Which low bits occur among `keys`: a quick test before the search."""
    light = np.zeros(1 << 20, dtype=bool)
    light[keys & np.uint64(len(light) - 1)] = True
    return light


def _candidates(words: Words, index: Keys, light: np.ndarray) -> set[tuple[int, int, int]]:
    """(text, item, place) whose windows share a key; places are rounded so
    that windows of one passage agree."""
    lengths = np.diff(words.offsets)
    counts = -(-lengths // index.walks.stride)
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = words.offsets[text] + index.walks.stride * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    found = set()
    if not len(starts):
        return found
    for keys in window_keys(words.hashes, words.offsets[text + 1], starts, index.walks, index.sizes).reshape(-1, len(starts)):
        likely = np.flatnonzero(light[keys & np.uint64(len(light) - 1)])
        low = np.searchsorted(index.keys, keys[likely], side="left")
        high = np.searchsorted(index.keys, keys[likely], side="right")
        for window, a, b in zip(likely[high > low], low[high > low], high[high > low], strict=True):
            place = starts[window] - index.offsets[a:b]
            found.update(zip([int(text[window])] * (b - a), index.items[a:b].tolist(), (place // 8).tolist(), strict=True))
    return found


def _short_copies(words: Words, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """(text, item id, first word, length) of every copy of a short item."""
    for size, items in index.short.items():
        keys = runs(words.hashes, size)
        wanted = np.sort(np.fromiter(items, np.uint64, len(items)))
        near = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        found = np.flatnonzero(wanted[near] == keys)
        text = np.searchsorted(words.offsets, found, side="right") - 1
        inside = found + size <= words.offsets[text + 1]
        for at, owner in zip(found[inside].tolist(), text[inside].tolist(), strict=True):
            for item in items[int(keys[at])]:
                yield owner, item, at - int(words.offsets[owner]), size


def _search(batches: Iterator[pa.RecordBatch], index: Index, max_edits: float) -> Iterator[pa.RecordBatch]:
    lights = [_light(table.keys) for table in index.tables]
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            words = cut_words(texts)
            ids = batch.column(0).slice(at, len(texts)).to_pylist()
            copies = [(ids[text], item, first, first + size, 0, size)
                      for text, item, first, size in _short_copies(words, index)]
            hits: dict[tuple, tuple] = {}
            candidates = set().union(*(_candidates(words, *table) for table in zip(index.tables, lights, strict=True)))
            for text, number, place in sorted(candidates):
                item = index.words[number]
                slack = 8 + int(max_edits * len(item))
                a = max(int(words.offsets[text]), 8 * place - slack)
                b = min(int(words.offsets[text + 1]), 8 * place + len(item) + slack)
                if np.count_nonzero(~np.isin(item, words.hashes[a:b])) > max_edits * len(item):
                    continue
                distance, start, end = closest(item, words.hashes[a:b])
                if distance <= max_edits * len(item):
                    first = int(a + start - words.offsets[text])
                    hits[text, number, first] = (ids[text], index.ids[number], first, first + end - start, distance,
                                                 len(item))
            rows = [*hits.values(), *copies]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows
                                             else [pa.array([], pa.int64())] * 6,
                                             names=[c.split()[0] for c in HITS.split(", ")])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        held += len(row[1] or "")
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Passages of `docs` within `max_edits` word edits per item word of an
    item of `benchmark`.

    docs: ``doc_id`` and ``text``; benchmark: ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of letters and digits in any case,
    so punctuation and line breaks don't matter; in scripts without spaces
    between words, such as Chinese or Thai, each character is a word.  Returns ``doc_id``,
    ``item_id``, ``start`` and ``end`` (words of the document, end
    exclusive), ``distance`` (word edits) and ``item_words``.

    Defined cases: null and empty texts have no hits.  Of items under
    MIN_WORDS words, down to a single one, only unedited copies are found.  A
    passage that several equal items share is reported for each.  Unedited
    copies are always found.  Of copies with as many edits as the default
    `max_edits` allows, over 90 % are, and over 95 % for items under LONG_WORDS words.

    The items travel to every task in blocks of BLOCK_CHARS characters; each
    block costs one pass over the documents, which are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(block: list[tuple]) -> DataFrame:
        index = spark.sparkContext.broadcast(build_index(block))
        return texts.mapInArrow(lambda it: _search(it, index.value, max_edits), HITS)

    return reduce(DataFrame.unionByName, map(search, _blocks(benchmark)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents table that copies a benchmark item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
