"""Batch jobs over ``text_lines`` (file_path, line_no, line_id, line).

Each job reads the whole table; tokenizing and counting run as native
Spark expressions with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions import text as tokens
from tidewater.operators import table_functions, user_functions, words
from tidewater.operators.parallelism import spread
from tidewater.session import shared_dir
from tidewater.sources import text as text_io
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import word_merge
from tidewater.streaming.runner import FiniteRun

# Oracles in DuckDB's dialect over a view named text_lines.  The class
# [\t\n\x0B\f\r ] is the six ASCII white-space characters.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[\t\n\x0B\f\r ]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_WITH_EMPTY_SQL = r"""
WITH cut AS (
  SELECT lower(line) AS s, regexp_replace(lower(line), '[\t\n\x0B\f\r ]+$', '') AS stripped FROM text_lines),
pieces AS (
  SELECT CASE WHEN s = '' THEN ['']
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(stripped, '[\t\n\x0B\f\r ]+') END AS arr FROM cut)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(arr) AS word FROM pieces) GROUP BY word
"""

TOKEN_PIECES_SQL = r"""
WITH cut AS (
  SELECT line_id, line AS s, regexp_replace(line, '[^A-Za-z0-9_]+$', '') AS stripped FROM text_lines),
pieces AS (
  SELECT line_id, CASE WHEN s = '' THEN ['']
                       WHEN stripped = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(stripped, '[^A-Za-z0-9_]+') END AS arr FROM cut)
"""

TOKEN_VOCABULARY_SQL = TOKEN_PIECES_SQL + r"""
SELECT DISTINCT unnest(arr) AS token FROM pieces
"""

PARTITION_TOKENIZE_SQL = TOKEN_PIECES_SQL + r"""
SELECT line_id::BIGINT AS line_id, pos::INTEGER AS pos, arr[pos] AS token
FROM (SELECT line_id, arr, unnest(range(1, len(arr) + 1)) AS pos FROM pieces)
"""

WORD_COUNT_PER_FILE_SQL = r"""
SELECT file_path, word, count(*)::BIGINT AS count
FROM (SELECT file_path, unnest(regexp_split_to_array(lower(line), '[\t\n\x0B\f\r ]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY file_path, word
"""

TOP_WORDS_PER_FILE_SQL = r"""
SELECT file_path, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word ASC) AS rank
  FROM (""" + WORD_COUNT_PER_FILE_SQL + r""")) WHERE rank <= 3
"""

TOP_WORDS_OVERALL_SQL = r"""
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank
  FROM (""" + WORD_COUNT_SQL + r""")) WHERE rank <= 20
"""

DISTINCT_LINES_SQL = r"""
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT file_path)::BIGINT AS files
FROM text_lines GROUP BY line
"""

TEXT_FILE_PROFILE_SQL = r"""
WITH l AS (
  SELECT file_path, count(*)::BIGINT AS lines,
         sum(CASE WHEN line = '' THEN 1 ELSE 0 END)::BIGINT AS empty_lines,
         sum(CASE WHEN line <> '' AND regexp_full_match(line, '[\t\n\x0B\f\r ]+') THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
         max(length(line))::INTEGER AS max_chars
  FROM text_lines GROUP BY file_path),
w AS (
  SELECT file_path, sum(count)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words
  FROM (""" + WORD_COUNT_PER_FILE_SQL + r""") GROUP BY file_path)
SELECT l.file_path, lines, empty_lines, blank_lines, max_chars,
       coalesce(tokens, 0)::BIGINT AS tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM l LEFT JOIN w USING (file_path)
"""

FILE_SEARCH_WEIGHTS_SQL = """
WITH counts AS (""" + WORD_COUNT_PER_FILE_SQL + """),
n AS (SELECT count(DISTINCT file_path) AS n FROM text_lines)
SELECT file_path, word, count, count(*) OVER (PARTITION BY word) AS files,
       count * ln((n + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
FROM counts, n"""

COUNTED_TEXT_WRITE_SQL = "SELECT count(*)::BIGINT AS rows_written FROM text_lines"

INCREMENTAL_WORD_COUNT_MERGE_SQL = (
    "SELECT word, count AS total FROM (" + WORD_COUNT_SQL + ")")
FILE_PARAGRAPHS_SQL = r"""
WITH marked AS (
  SELECT *, regexp_full_match(line, '[\t\n\x0B\f\r ]*') AS blank FROM text_lines),
placed AS (
  SELECT *, count(*) FILTER (WHERE blank) OVER (PARTITION BY file_path ORDER BY line_no, line_id) AS blanks FROM marked)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY blanks)::BIGINT AS paragraph,
       arg_min(line_no, (line_no, line_id)) AS first_line, arg_max(line_no, (line_no, line_id)) AS last_line,
       count(*)::BIGINT AS lines, string_agg(line, chr(10) ORDER BY line_no, line_id) AS text
FROM placed WHERE NOT blank GROUP BY file_path, blanks"""


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select(*cols)


def _text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Lines about to be tokenized, spread over all cores if the table is
    stored in too few splits."""
    return spread(_lines(spark, data_dir, *cols))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words cut at runs of ASCII white space, counted: (word, count)."""
    return words.word_count(_text(spark, data_dir, "line"))


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The file-to-file word count: read text files one record per line,
    count words, and write ``word count`` lines into a single text file."""
    counts = words.word_count(text_io.read_lines(spark, input_path))
    text_io.write_delimited(counts, output_path, field_sep=" ", num_files=1)


def word_count_with_empty_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that also counts the empty word of empty lines and of
    lines starting with white space."""
    return words.word_count(_text(spark, data_dir, "line"), tokenizer=tokens.words_with_empty)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct case-sensitive tokens cut at runs of non-word characters."""
    return words.vocabulary(_text(spark, data_dir, "line"))


def partition_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence (line_id, pos, token), cut per partition."""
    return user_functions.tokenize_partitions(_text(spark, data_dir, "line_id", "line"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_path, word, count) for every word of every file."""
    return words.word_count_per_file(_lines(spark, data_dir, "file_path", "line_no", "line"))


def file_search_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_path, word, count, files, weight): how well each word sets a
    file apart, for keyword search."""
    files = _lines(spark, data_dir, "file_path").distinct()
    return words.search_weights(word_count_per_file(spark, data_dir), files, "file_path")


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most frequent words of each file: (file_path, rank, word, count)."""
    return words.top_words(word_count_per_file(spark, data_dir), n, by=["file_path"])


def top_words_overall(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most frequent words of all files: (rank, word, count)."""
    return words.top_words(batch_word_count(spark, data_dir), n)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line once: (line, occurrences, files)."""
    return words.distinct_lines(_lines(spark, data_dir, "file_path", "line"))


def text_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file quality profile of the text input."""
    return words.file_profile(_text(spark, data_dir, "file_path", "line_no", "line"))


def write_counted(df: DataFrame, path: str, text_col: str = "line") -> int:
    """Write `text_col` unchanged as text records and return the number of
    rows written, counted across all tasks during the write."""
    observed, observation = user_functions.count_rows(df.select(text_col), "rows_written")
    text_io.write_lines(observed, path)
    return int(observation.get["rows_written"])


def counted_text_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line to a text sink under the shared folder while
    counting; returns (rows_written)."""
    written = write_counted(_lines(spark, data_dir, "line"), shared_dir(spark, "counted-text"))
    return spark.createDataFrame([(written,)], "rows_written bigint")


def incremental_word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals kept current by merging each arriving batch of files:
    (word, total)."""
    run = FiniteRun(spark, "incremental-word-count-merge")
    root = f"{run.base}/table"
    lines = read_table_stream(spark, data_dir, "text_lines").select("file_path", "line_no", "line")
    word_merge.start_word_merge(lines, root, run.checkpoint, trigger={"availableNow": True}).awaitTermination()
    return word_merge.current_totals(spark, root)


def side_file_passthrough(spark: SparkSession, data_dir: str, side_file: str) -> DataFrame:
    """Every line (line_id, line) with the line count of `side_file`, which
    is shipped to the workers and read once per task."""
    return user_functions.attach_side_file(spark, _lines(spark, data_dir, "line_id", "line"), side_file)


def file_paragraphs(spark: SparkSession, data_dir: str, function: type = table_functions.Paragraphs,
                    schema: str = table_functions.Paragraphs.SCHEMA) -> DataFrame:
    """The caller's table function over the lines of each file, in order; by
    default it returns the file's paragraphs."""
    lines = _lines(spark, data_dir, "file_path", "line_no", "line_id", "line")
    return table_functions.apply_to_groups(lines, function, schema, ["file_path"], ["line_no", "line_id"])
