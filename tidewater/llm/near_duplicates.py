"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles.  Every permutation
of the shingles gives two signature values, its minimum and its maximum, so
a signature costs half the hash evaluations of plain min-hashing.  Bands of
signature values bring similar documents together; a link counts only after
the full sets have been compared.

Steps, all in Spark:

1. One pass over the texts gives each document its set size, a digest of
   its set and its band keys.  Documents with equal sets become one node,
   named by their smallest id.
2. Each band bucket links its members to its smallest node.  The components
   of these unverified links are clusters: every true link that a band
   found lies inside one.
3. The texts of each cluster meet in blocks of bounded size.  Inside a
   block a matrix product gives all intersection sizes at once, and only a
   spanning forest of the true links leaves the task.  A large cluster is
   cut into several blocks that share a few anchor texts, which join the
   groups found in them.
4. What a large cluster has outside its main group then meets every block of
   it.  Near copies of one text nearly always form one group in step 3, so
   the work grows with their number and not with its square.
5. The components of the verified links are the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.word_hash import WHITE_SPACE, combine, hash_words, mix, shingle_sets, text_slices
from tidewater.session import shared_dir, ship_package
from tidewater.sources.tables import read_table

BANDS, ROWS = 28, 7
# Shingles of one block: about 8 MB of hashes.  A short text counts as
# SMALL_SET, which bounds a block to 4,000 texts and their matrix to 64 MB.
BLOCK_SHINGLES = 1_000_000
SMALL_SET = 250
# Texts of a large cluster, on average, that all of its blocks see.
ANCHORS = 8
_COLUMNS = 4096


def _band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band keys (texts x bands) from the minimum and the maximum of each
    permutation; all sets must have a member."""
    rng = np.random.default_rng(7)
    shingles = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    values = []
    for _ in range(-(-bands * rows // 2)):
        flip, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
        permuted = (shingles ^ flip) * (factor | np.uint64(1))
        values += [np.minimum.reduceat(permuted, at), np.maximum.reduceat(permuted, at)]
    keys = [combine(values[k * rows:(k + 1) * rows]) + np.uint64(k) for k in range(bands)]
    return mix(np.stack(keys, axis=1)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            sets = shingle_sets(hash_words(texts, WHITE_SPACE), size)
            full = [s for s in sets if len(s)]
            keys = iter(_band_keys(full, bands, rows).tolist() if full else ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(texts)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "bands"])


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between `sets`.

    A link needs 100 * intersection >= percent * union.  Shingles that only
    one set has can't be shared, so the matrix leaves them out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    renamed = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], renamed[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    forest, fresh = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        if not fresh[root]:
            continue
        fresh[root], reached = False, [root]
        while reached:
            at = reached.pop()
            both = common[at].astype(np.int64)
            new = np.flatnonzero((100 * both >= percent * (sizes[at] + sizes - both)) & fresh)
            fresh[new] = False
            reached += new.tolist()
            forest += [(root, int(k)) for k in new]
    return forest


def _verify(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; each block's sets are compared together."""
    block, nodes, sets = None, [], []

    def result() -> pa.RecordBatch:
        found = _links(sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([nodes[a] for a, _ in found], pa.int64()),
                                           pa.array([nodes[b] for _, b in found], pa.int64())], names=["a", "b"])

    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
        ids = batch.column(3).to_pylist()
        for at, texts in text_slices(batch.column(4)):
            for k, shingles in enumerate(shingle_sets(hash_words(texts, WHITE_SPACE), size), at):
                if keys[k] != block:
                    yield result()
                    block, nodes, sets = keys[k], [], []
                nodes.append(ids[k])
                sets.append(shingles)
    yield result()


def _own_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """(node, component, i, j): the block of each text, and all blocks of its
    cluster for an anchor."""
    clusters = members.groupBy("component").agg(
        F.count("*").alias("nodes"), F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    anchor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("anchor")), F.col("nodes")) < ANCHORS)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return members.join(clusters, "component").select("node", "component", F.lit(0).alias("i"), F.explode(
        F.when(anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("j"))


def _open_blocks(members: DataFrame, groups: DataFrame, block_shingles: int) -> DataFrame:
    """(node, component, i, j) of the pairs of blocks that are still to be
    compared: in clusters of several blocks, every text outside the main group
    with all others.  Blocks are half as large here, because two meet."""
    large = members.groupBy("component").agg(F.sum("size").alias("total")).where(F.col("total") > block_shingles)
    found = (members.join(large.select("component"), "component")
             .join(groups.select("node", F.col("component").alias("group")), "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    main = (found.groupBy("component", "group").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("main")))
    marked = found.join(main, "component").withColumn("outside", F.col("group") != F.col("main"))
    blocks = lambda chosen: F.ceil(2 * F.sum(F.when(chosen, F.col("size")).otherwise(0)) / block_shingles).cast("int")
    counts = marked.groupBy("component").agg(blocks(~F.col("outside")).alias("inner"), blocks(F.col("outside")).alias("outer"))
    # Blocks of the main group come first, then those of the texts outside.
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    own = F.when(F.col("outside"), F.col("inner") + place("outer")).otherwise(place("inner"))
    first = F.when(F.col("outside"), F.lit(0)).otherwise(F.col("inner"))
    return (marked.join(counts.where("outer > 0"), "component")
            .select("node", "component", own.alias("own"), F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)).alias("other"))
            .select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 85, bands: int = BANDS,
                    rows: int = ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` or more.

    docs: ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id reachable through links) and ``kept`` (doc_id = component_id).

    Defined cases: a null, empty or blank text has no shingles and stays on
    its own.  Rows with a null doc_id are never linked: component_id is null
    and kept is true.  Rows that share a doc_id count as one document.  An
    empty table gives an empty result.

    A pair at exactly 85 % shares no band once in 50,000 times with the
    default bands; pairs above that are missed less often still.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = shared_dir(spark, "sketches")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda it: _sketch(it, shingle_words, bands, rows),
        "doc_id long, n_shingles long, digest binary, bands array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)
    known = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    names = known.groupBy("digest").agg(F.min("doc_id").alias("node"))

    buckets = known.join(names.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    clusters = connected_components(buckets.join(crowded, "bucket").select(F.col("node").alias("a"), F.col("low").alias("b")))
    sizes = known.groupBy(F.col("doc_id").alias("node")).agg(F.greatest(F.max("n_shingles"), F.lit(SMALL_SET)).alias("size"))
    members_path = shared_dir(spark, "clusters")
    clusters.join(sizes, "node").write.parquet(members_path)
    members = spark.read.schema("node long, component long, size long").parquet(members_path)

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))

    def links(placed: DataFrame) -> DataFrame:
        # What is placed grows with the table, so it isn't to be broadcast.
        meeting = (texts.join(placed.hint("merge"), "node").select("component", "i", "j", "node", "text")
                   .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j"))
        return meeting.mapInArrow(lambda it: _verify(it, shingle_words, percent), "a long, b long")

    groups = connected_components(links(_own_blocks(members, block_shingles)))
    left = _open_blocks(members, groups, block_shingles)
    if not left.isEmpty():
        groups = connected_components(links(left).unionByName(groups.toDF("a", "b")))

    joined = names.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    # Rows that share an id but not a text fall into the smallest of their groups.
    return (sketches.join(joined, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
