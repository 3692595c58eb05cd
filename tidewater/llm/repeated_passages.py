"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a string of `length` bytes that covers it also starts at any
other place.  Finding these strings means sorting all suffixes of the corpus
and comparing neighbours.  The sort is done in buckets, so that no task holds
more than one bucket of bounded size:

1. The smallest hash among all 40-byte pieces of a string names its bucket.
   Equal strings share it, and neighbouring strings mostly do too, so a text
   falls into segments of about 80 strings each.  Only hashes of segments move.
2. A bucket with one segment has no repeat, and one where all segments are
   equal consists of repeats.  Neither is sorted.
3. The other buckets get the bytes of their different segments and sort
   their suffixes.  Long ties are resolved by a difference cover: places
   chosen so that any two suffixes reach a chosen place after the same few
   bytes.  The chosen places, a fifth of all, are ranked once beforehand, and
   two ranks settle what hundreds of bytes would.
4. A bucket with very many different segments, such as those around one
   sentence that half of all texts quote, is not sorted in one task.  Its
   strings are counted one by one, aggregated before the shuffle.

Texts are known by a digest, so copies of a text share their results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_hash import mix, text_slices
from tidewater.session import shared_dir, ship_package
from tidewater.sources.tables import read_table

LENGTH = 200
# Bytes of the pieces whose hashes name buckets.
PIECE = 40
# Any two numbers reach, by adding the same number below 31, two numbers whose remainders by 31 are in the cover.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
# Bytes compared directly at both ends of a string.
END = 64
# Different segments of one bucket that a task sorts: about 3 MB.
BUCKET_SEGMENTS = 10_000
# Bytes sorted at once.
SORTED_BYTES = 4_000_000

SEGMENTS = "digest binary, start int, strings int, bucket long, name long, periodic boolean"
CUT = "bucket long, digest binary, start int, bytes binary, crowded boolean"
FOUND = "digest binary, first int, last int"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

_RNG = np.random.default_rng(20260309)
_PIECE_VALUES, _NAME_VALUES = _RNG.integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`pick` (minimum or maximum) of every `width` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.zeros(-(-len(values) // width) * width, values.dtype)
    blocks[:len(values)] = values
    blocks[len(values):] = values[-1]
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1:width - 1 + n])


def _segment_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into segments of strings that share a bucket."""
    width = length - PIECE + 1
    powers = inverse = np.ones(1, np.uint64)
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = texts.buffers()[2]
            raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
            bounds = bounds - bounds[0]
            if len(raw) < length:
                continue
            if len(powers) <= len(raw):
                powers, inverse = _powers(_BASE, 2 * len(raw)), _powers(pow(_BASE, -1, 2**64), 2 * len(raw))
            sums = np.zeros((2, len(raw) + 1), np.uint64)
            for row, values in zip(sums, (_PIECE_VALUES, _NAME_VALUES), strict=True):
                np.cumsum(values[raw] * powers[:len(raw)], out=row[1:])
            pieces = mix((sums[0, PIECE:] - sums[0, :-PIECE]) * inverse[:len(raw) - PIECE + 1])
            lowest = _slide(np.minimum, pieces, width)
            # Strings that lie inside one text.
            inside = np.zeros(len(lowest) + 1, np.int64)
            long = np.diff(bounds) >= length
            np.add.at(inside, bounds[:-1][long], 1)
            np.add.at(inside, bounds[1:][long] - length + 1, -1)
            inside = np.cumsum(inside[:-1]) > 0
            new = inside.copy()
            new[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1])
            starts = np.flatnonzero(new)
            stops = np.append(starts[1:], len(lowest))
            ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
            stops = np.minimum(stops, ends[np.searchsorted(ends, starts, side="right")])
            # Repetitive text keeps one bucket for long; cut it, so that a segment's repeats leave no gap.
            parts = -(-(stops - starts) // length)
            starts = np.repeat(starts, parts) + length * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            stops = np.minimum(starts + length, np.repeat(stops, parts))
            # A segment can repeat a string of its own only if it holds the piece of its bucket twice.
            edge = np.zeros(width - 1, np.uint64)
            chosen = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, lowest, edge]), width) == pieces)
            twice = np.flatnonzero(pieces[chosen[1:]] == pieces[chosen[:-1]])
            left, right = chosen[twice], np.append(chosen[twice + 1], len(raw) + length)
            periodic = right[np.searchsorted(left, starts)] < stops - 1 + width
            tails = stops + length - 1
            names = mix((sums[1, tails] - sums[1, starts]) * inverse[starts] + (tails - starts).astype(np.uint64))
            text = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text + at)), pa.array((starts - bounds[text]).astype(np.int32)),
                pa.array((stops - starts).astype(np.int32)), pa.array(lowest[starts].view(np.int64)),
                pa.array(names.view(np.int64)), pa.array(periodic)], names=[c.split()[0] for c in SEGMENTS.split(", ")])


def _rank(high: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
    """Ranks of values, or of pairs of ranks; equal ones get the same."""
    values = high if low is None else high << np.uint64(32) | low
    order = np.argsort(values)
    placed = values[order]
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(np.append(False, placed[1:] != placed[:-1]))
    return ranks


def repeated_strings(raw: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the `length` bytes at each of `starts` also stand at another one of them."""
    tail = length - END
    deep = tail // PERIOD + 1
    padded = np.concatenate([raw, np.zeros(2 * length + 2 * PERIOD, np.uint8)])
    n = len(raw) + length
    words = np.zeros(n + END, np.uint64)
    for k in range(8):
        words |= padded[k:k + len(words)].astype(np.uint64) << np.uint64(56 - 8 * k)
    by_8 = _rank(words)
    by_16 = _rank(by_8[:-8], by_8[8:])
    by_32 = _rank(by_16[:-16], by_16[16:])
    # Only strings whose two ends stand elsewhere too can be repeats.
    ends = [_rank(by_32[at], by_32[at + 32]) for at in (starts, starts + tail)]
    both = _rank(*ends)
    tied = np.flatnonzero(np.bincount(both.astype(np.int64))[both.astype(np.int64)] > 1)
    # Rank the cover's places by their next bytes, about as many as lie between both ends.
    places = (np.arange(0, n - PERIOD, PERIOD)[:, None] + COVER).ravel()
    ranks, depth = _rank(by_16[places], by_16[places + PERIOD - 16]), 1
    while depth < deep:
        ahead = min(depth, deep - depth)
        ranks = _rank(ranks[:-ahead * len(COVER)], ranks[ahead * len(COVER):])
        depth += ahead
    number = np.full(PERIOD, -1)
    number[COVER] = np.arange(len(COVER))
    repeated = np.zeros(len(starts), bool)
    at = starts[tied]
    keys, owners = [], []
    for ahead in range(PERIOD):
        covered = number[(at + ahead) % PERIOD]
        here = np.flatnonzero(covered >= 0)
        place = (at[here] + ahead) // PERIOD * len(COVER) + covered[here]
        keys.append((both[tied[here]] * np.uint64(PERIOD) + np.uint64(ahead)) << np.uint64(32) | ranks[place])
        owners.append(tied[here])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    repeated[owners[order[same]]] = repeated[owners[order[same + 1]]] = True
    return repeated


def _sort_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """First and last repeated string of each segment.  A bucket's segments come one after another."""
    held: list[tuple] = []
    size = 0

    def sort() -> pa.RecordBatch:
        raw = np.frombuffer(b"".join(row[3] for row in held), np.uint8)
        sizes = np.array([len(row[3]) for row in held])
        counts = sizes - length + 1
        first = np.cumsum(counts) - counts
        starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, counts)
        found = np.flatnonzero(repeated_strings(raw, starts, length))
        owner = np.searchsorted(first, found, side="right") - 1
        owners, low = np.unique(owner, return_index=True)
        high = np.append(low[1:], len(found)) - 1
        base = np.array([row[2] for row in held])[owners] - first[owners]
        return pa.RecordBatch.from_arrays([
            pa.array([held[k][1] for k in owners], pa.binary()), pa.array((found[low] + base).astype(np.int32)),
            pa.array((found[high] + base).astype(np.int32))], names=["digest", "first", "last"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size >= SORTED_BYTES and row[0] != held[-1][0]:
                yield sort()
                held.clear()
                size = 0
            held.append(row)
            size += len(row[3])
    if held:
        yield sort()


def _cut_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text.  Copies of a text follow each other and count once."""
    last = None
    rows: list[tuple] = []
    size = 0

    def cut() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                                          names=[c.split()[0] for c in CUT.split(", ")])

    for batch in batches:
        for digest, text, wanted in zip(*batch.columns, strict=True):
            if digest == last:
                continue
            last, text = digest, text.as_py()
            for w in wanted.as_py():
                part = text[w["start"]:w["start"] + w["strings"] + length - 1]
                rows.append((w["bucket"], digest.as_py(), w["start"], part, w["crowded"]))
                size += len(part)
            if size >= SORTED_BYTES:
                yield cut()
                rows.clear()
                size = 0
    yield cut()


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kept, done, spans = [], 0, 0
            for first, last in sorted((f["first"], f["last"] + length) for f in found or ()):
                if first > done or not spans:
                    kept.append(text[done:first])
                    spans += 1
                done = max(done, last)
            kept = b"".join([*kept, text[done:]])
            rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
        kinds = (pa.int64(),) * 4 + (pa.binary(),)
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                                         names=[c.split()[0] for c in KEPT.split(", ")])


def _digest(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def repeated_places(texts: DataFrame, length: int = LENGTH, bucket_segments: int = BUCKET_SEGMENTS) -> DataFrame:
    """Where repeated strings of `length` bytes start.

    texts: ``digest`` and ``text``, copies included.  Returns one row per
    ``digest`` with repeats: ``found`` lists pairs ``first`` and ``last``.
    The strings that start there are repeats, are at most `length` bytes
    apart, and cover all bytes that repeats between them cover.
    """
    spark = texts.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = shared_dir(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    segments = written(texts.mapInArrow(lambda batches: _segment_texts(batches, length), SEGMENTS), "segments")
    buckets = segments.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("name").alias("low"), F.max("name").alias("high"), F.bool_or("periodic").alias("periodic"))
    buckets = buckets.where("n > 1 OR periodic").select("bucket", F.expr("low <> high OR n = 1").alias("mixed"))
    shared = written(segments.drop("periodic").join(buckets, "bucket"), "shared-segments")
    mixed = shared.where("mixed")
    names = written(mixed.groupBy("bucket", "name").agg(
        F.count("*").alias("copies"), F.min(F.struct("digest", "start", "strings")).alias("place")), "segment-names")
    sizes = names.groupBy("bucket").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("fewest = 1")
    wanted = names.join(sizes.select("bucket", (F.col("n") > bucket_segments).alias("crowded")), "bucket")
    wanted = wanted.groupBy("place.digest").agg(
        F.collect_list(F.struct("bucket", "place.start", "place.strings", "crowded")).alias("wanted"))
    cut = texts.select("digest", F.col("text").cast("binary").alias("text")).join(wanted.hint("merge"), "digest")
    cut = written(cut.mapInArrow(lambda batches: _cut_segments(batches, length), CUT), "bucket-bytes")
    sorted_ = (cut.where("NOT crowded").drop("crowded").repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(lambda batches: _sort_buckets(batches, length), FOUND))
    strings = cut.where("crowded").select("digest", "start", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("k"), "bytes")
    strings = strings.select("digest", "start", "k", _digest(F.col("bytes").substr(F.col("k") + 1, F.lit(length))).alias("string"))
    counted = (strings.join(strings.groupBy("string").count().where("count > 1"), "string").groupBy("digest", "start")
               .agg(F.min("k").alias("low"), F.max("k").alias("high")).selectExpr("digest", "start + low", "start + high"))
    whole = shared.where("NOT mixed").unionByName(mixed.join(names.where("copies > 1").select("bucket", "name"), ["bucket", "name"]))
    found = whole.selectExpr("digest", "start AS first", "start + strings - 1 AS last").union(sorted_).union(counted)
    return found.groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("found"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, bucket_segments: int = BUCKET_SEGMENTS) -> DataFrame:
    """Remove every byte that a repeated string of `length` bytes covers.

    docs: ``doc_id`` (long) and ``text``; other columns are ignored.
    length: at least 100.  bucket_segments: how many different segments of
    one bucket a task sorts; larger buckets are counted string by string.

    Texts are UTF-8 bytes, and a string lies inside one text.  All its
    occurrences go, the first one too, and overlapping ones in one text count.
    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes.  A run can begin or end
    inside a character.

    Defined cases: a null text counts as empty.  Shorter texts stay whole.
    Each repeated row of `length` bytes or more loses everything.  Missing
    and shared ids are allowed, as texts are compared and not ids.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", _digest(F.col("text")))
    found = repeated_places(rows.select("digest", "text"), length, bucket_segments)
    rows = rows.join(found, "digest", "left").select("doc_id", F.col("text").cast("binary"), "found")
    return rows.mapInArrow(lambda batches: _remove(batches, length), KEPT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each document, with a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
