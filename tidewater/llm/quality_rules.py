"""Quality rules that judge lines first and documents afterwards.

Every line is held against punctuation, navigation and boilerplate rules;
lines that fail are removed.  A document goes when it is too short, repeats
itself too much, or loses too large a share of its text.  All of it is one
narrow pass of native expressions over each text: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.expressions import let
from tidewater.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# A sentence may close with a quote or a bracket after its last mark.
TERMINAL = r"""[.!?:;…。！？।؟]["'”’»)\]]*[\x20\x09-\x0D]*$"""
# Phrases of page furniture, in lower case.
BOILERPLATE = ("(?:lorem ipsum|enable javascript|cookie policy|privacy policy|all rights reserved|terms of use"
               "|terms of service|sign up for our newsletter|skip to (?:main )?content)")

COUNTS_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM d),
grams AS (SELECT doc_id, i, words[i] AS a, words[i + 1] AS b, words[i + 2] AS c
          FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS i FROM w)),
twice AS (SELECT doc_id, i FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, a, b, c) AS n FROM grams) WHERE n > 1),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM twice, range(3) AS r(k) GROUP BY doc_id),
lines AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n
          FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM d)
          WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words)::BIGINT AS n_words, length(array_to_string(words, ''))::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]'))::BIGINT AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(covered.n, 0) > 50 * len(words) AS base_failed
FROM w LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)"""


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more."""
    windows = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def twice(rows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def cover(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.coalesce(let(F.sort_array(windows), lambda rows: let(twice(rows), cover)), F.lit(0)).cast("long")


def _line_fails(line: Column) -> Column:
    """Does a line with at least one word break a rule?  Word counts come
    first, so that long lines skip the expressions meant for short ones."""
    chars = F.length(line)
    separators = F.regexp_count(line, F.lit("[|»>•·]"))
    marks = F.regexp_count(line, F.lit("[!#*$%&<>{}~^=]"))
    return let(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), lambda words: (
        ((words < 5) & ~line.rlike(TERMINAL)) | ((words < 40) & F.lower(line).rlike(BOILERPLATE))
        | (10 * marks >= chars) | let(separators, lambda n: (n >= 2) & (4 * n >= words))))


def quality_rules(docs: DataFrame, min_words: int | Column = 50, max_repeat_percent: int = 50,
                  max_lost_percent: int = 30) -> DataFrame:
    """Judge and clean the documents of `docs`.

    docs: any columns, among them ``text``.  All come back, followed by
    ``clean_text`` (the lines that pass, joined), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``lost_chars`` (size
    of the removed lines), ``base_failed`` (fewer than `min_words` words, or
    more than `max_repeat_percent` % of them in repeated 3-word windows) and
    ``kept`` (not base_failed, and at most `max_lost_percent` % of the text
    removed).  Input columns with those names are replaced.  `min_words` may
    depend on the document, ``n_words`` included.

    Defined cases: a null text counts as empty; an empty text has no words
    and isn't kept.  Blank lines are never removed and never counted.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.split(text, "\n", -1)
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    judged = F.transform(lines, lambda line: F.struct(
        line.alias("line"), (has_word(line) & _line_fails(line)).alias("fails")))
    found = docs.withColumns({
        "_words": F.array_remove(F.split(text, WHITE_SPACE, -1), ""),
        "_full": F.filter(lines, has_word),
        "_judged": judged,
    })
    n_words = F.size("_words").cast("long")
    counted = found.withColumns({
        "n_words": n_words,
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"),
        "n_repeat_words": let(F.col("_words"), _repeated_words),
        "lost_chars": F.aggregate("_judged", F.lit(0).cast("long"), lambda total, x: total + F.when(
            x["fails"], F.length(x["line"])).otherwise(0)),
        "clean_text": F.array_join(F.transform(F.filter("_judged", lambda x: ~x["fails"]), lambda x: x["line"]), "\n"),
    }).drop("_words", "_full", "_judged")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.length(text))
    # As the output of a generator, a filter on the verdict stays above the
    # counts; pushed below them it would compute them all again.
    return counted.withColumn("base_failed", failed).withColumn("kept", F.explode(F.array(kept)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the documents table."""
    judged = quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_chars")
