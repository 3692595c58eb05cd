"""Word counting, vocabularies and per-file text profiles.

All counting is a native ``explode`` followed by ``groupBy().count()``:
Spark aggregates partially inside each scan task before the shuffle, so a
word that makes up a large share of the text is collapsed to one row per
task and never concentrates in one reducer.

Counts per file have nearly as many rows as the files have different words,
so `word_count_per_file` also bounds how much text each task counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import text as tokens
from tidewater.operators import ranking
from tidewater.operators.parallelism import text_partitions

# Neighbouring lines of a file that are counted together before the shuffle.
BLOCK_LINES = 1000
# Tasks that share the words of one file at most.  Later steps per file (its
# first words, its totals) get a few rows from each of them.
FILE_SLICES = 16


def explode_tokens(df: DataFrame, tokens_col: Column, keep: list[str] | None = None,
                   name: str = "word") -> DataFrame:
    """One row per token of `tokens_col`, carrying the columns in `keep`."""
    keep = keep or []
    return df.select(*keep, F.explode(tokens_col).alias(name))


def word_count(df: DataFrame, text_col: str = "line", tokenizer=tokens.words,
               by: list[str] | None = None, count_name: str = "count") -> DataFrame:
    """Count every token of `text_col` per distinct (by..., word)."""
    by = by or []
    exploded = explode_tokens(df, tokenizer(F.col(text_col)), keep=by)
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(count_name))


def word_count_per_file(lines: DataFrame, file_col: str = "file_path", text_col: str = "line",
                        line_no_col: str = "line_no") -> DataFrame:
    """(`file_col`, word, count) for every lower-cased word of every file.

    Words are first counted in blocks of neighbouring lines, then the blocks
    of a file are added up word by word.  Both steps run in as many tasks as
    the amount of text asks for, so a task's memory does not grow with the
    number of files, and neither a large file nor a frequent word ends up in
    one task.
    """
    partitions = text_partitions(lines, text_col)
    blocks = lines.select(file_col, text_col, F.floor(F.col(line_no_col) / BLOCK_LINES).alias("_block"))
    exploded = explode_tokens(blocks.repartition(partitions, file_col, "_block"), tokens.words(text_col),
                              keep=[file_col, "_block"])
    counted = exploded.groupBy(file_col, "_block", "word").agg(F.count(F.lit(1)).alias("count"))
    sliced = counted.withColumn("_slice", F.pmod(F.hash("word"), F.lit(FILE_SLICES)))
    return (sliced.repartition(partitions, file_col, "_slice").groupBy(file_col, "_slice", "word")
            .agg(F.sum("count").alias("count")).drop("_slice"))


def search_weights(counts: DataFrame, documents: DataFrame, by: str) -> DataFrame:
    """Add ``files``, how many documents have the word, and ``weight``,
    count * ln((N + 1) / (files + 1)) for N documents.

    counts: one row per (`by`, word) with ``count``; documents: one row per
    document, those without words included.  The word totals are joined
    back, not taken from a window, so a word that every document has can be
    split over tasks.  They are taken from the same columns as the rows they
    are joined to: Spark then counts and shuffles the words once for both.
    """
    total = documents.agg(F.count(F.lit(1))).scalar()
    files = counts.groupBy("word").agg(F.count("count").alias("files"))
    weight = F.col("count") * F.log((total + 1) / (F.col("files") + 1))
    return counts.join(files, "word").select(by, "word", "count", "files", weight.alias("weight"))


def top_words(counts: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    """The n first words per group of `by` (or overall), ranked by count
    descending, then word ascending (code points)."""
    order = [F.col("count").desc(), F.col("word").asc()]
    if by:
        ranked = ranking.first_n_per_group(counts, n, by, order, rank_name="rank")
    else:
        ranked = ranking.top_n(counts, n, order)
    return ranked.select(*(by or []), F.col("rank").cast("int"), "word", "count")


def distinct_lines(df: DataFrame, text_col: str = "line", file_col: str = "file_path") -> DataFrame:
    """Each distinct line text once, with its occurrences and number of files."""
    return df.groupBy(F.col(text_col).alias("line")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct(file_col).alias("files"))


def vocabulary(df: DataFrame, text_col: str = "line", tokenizer=tokens.word_tokens,
               name: str = "token") -> DataFrame:
    """Distinct tokens of all lines."""
    return explode_tokens(df, tokenizer(F.col(text_col)), name=name).distinct()


def file_profile(df: DataFrame, file_col: str = "file_path", text_col: str = "line",
                 line_no_col: str = "line_no") -> DataFrame:
    """Per-file quality profile: lines, empty and blank lines, longest line,
    tokens and distinct lower-cased words.

    Line statistics and word statistics are two aggregations over the same
    scan; the word side first collapses to (file, word) so that the
    distinct count needs no per-file set of words.
    """
    line = F.col(text_col)
    blank = (line != "") & line.rlike("^" + tokens.WHITESPACE_RUN + "\\z")
    line_stats = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((line == "").cast("long")).alias("empty_lines"),
        F.sum(blank.cast("long")).alias("blank_lines"),
        F.max(F.char_length(line)).cast("int").alias("max_chars"))
    per_word = word_count_per_file(df, file_col, text_col, line_no_col)
    word_stats = per_word.groupBy(file_col).agg(
        F.sum("count").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"))
    return (line_stats.join(word_stats, file_col, "left")
            .select(file_col, "lines", "empty_lines", "blank_lines", "max_chars",
                    F.coalesce("tokens", F.lit(0)).alias("tokens"),
                    F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")))
