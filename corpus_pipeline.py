"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the same columns; the last one returns packed pieces.  `run` writes
every stage's result and reads it back as the next one's input, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_rules import quality_rules
from tidewater.llm.secret_scan import find_secrets, redact
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table


MIN_WORDS = 50
# Scripts that put no spaces between words: each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"

# A benchmark item of fewer words is an ordinary phrase, and no leak, if more
# than this share of all documents hold it, and more than FEW documents.
PHRASE_WORDS = 8
COMMON_SHARE = 0.001
FEW = 10


def _apart(docs: DataFrame) -> DataFrame:
    """``text``, and the whole row as ``document``, so that no column of the
    input clashes with what an operator adds."""
    return docs.select("text", F.struct("*").alias("document"))


def _together(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents again, with column `text` as their text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*(new.get(name, F.col("document")[name]).alias(name) for name in columns))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with a number of its own, ``row``.  They are
    written, so that the numbers stay the same however often they are read."""
    path = shared_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    return spark.read.parquet(path)


def _texts(rows: DataFrame) -> DataFrame:
    """Numbered rows as an operator takes them: the number stands for the id,
    which may be missing or shared by several documents."""
    return rows.select(F.col("row").alias("doc_id"), F.col("document")["text"].alias("text"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that break a rule, and documents that the rules reject."""
    words = F.col("n_words")
    least = F.when(words >= MIN_WORDS, MIN_WORDS).otherwise(MIN_WORDS - F.regexp_count("text", F.lit(UNSPACED)))
    return _together(quality_rules(_apart(docs), min_words=least).where("kept"), "clean_text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, at 80 % similarity."""
    rows = _numbered(spark, docs)
    kept = near_duplicates(_texts(rows), percent=80).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, ordinary phrases aside."""
    rows = _numbered(spark, docs)
    items = read_table(spark, data_dir, "benchmark").select(F.monotonically_increasing_id().alias("item_id"), "text")
    path = shared_dir(spark, "leaks")
    find_leaks(_texts(rows), items).select(F.col("doc_id").alias("row"), "item_id", "item_words").distinct().write.parquet(path)
    leaks = spark.read.parquet(path)
    many = max(FEW, int(COMMON_SHARE * rows.count()))
    phrases = leaks.where(F.col("item_words") < PHRASE_WORDS).groupBy("item_id").count().where(F.col("count") > many)
    return rows.join(leaks.join(phrases, "item_id", "left_anti"), "row", "left_anti").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return _together(redact(find_secrets(_apart(docs))), "text", docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
