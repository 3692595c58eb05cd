"""Tokenizers with the cutting rules of Java's ``String.split``.

Spark's ``split`` keeps trailing empty pieces, Java's drops them.  The jobs
reproduce the Java rules exactly with native expressions:

* an empty input gives one empty token;
* otherwise trailing separators are removed first; if nothing is left the
  result is empty, else the rest is split, which keeps a leading empty
  piece before a leading separator and empty pieces between adjacent
  single-character separators.

Four dialects are used by the word-count jobs: `words` (batch count),
`words_with_empty` (batch count keeping the empty word), `socket_tokens`
(stream count) and `word_tokens` (vocabulary).  Patterns are Java regular
expressions evaluated by Spark itself, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: tab, line feed, vertical tab,
# form feed, carriage return and space.  No-break and other Unicode spaces
# are deliberately not separators.
ASCII_WHITESPACE = "[\\t\\n\\x0B\\f\\r ]"
# Characters other than ASCII letters, ASCII digits and underscore (Java's
# ASCII-only \\W): accented letters and CJK characters separate tokens.
NON_WORD = "[^A-Za-z0-9_]"
# One or more of them.
WHITESPACE_RUN = ASCII_WHITESPACE + "+"
NON_WORD_RUN = NON_WORD + "+"
# The characters of ASCII_WHITESPACE, for rtrim.
WHITESPACE_CHARS = "\t\n\x0b\f\r "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, separator_class: str, runs: bool,
               trim_chars: str | None = None) -> Column:
    """array<string> of the pieces Java's ``text.split(regex)`` returns,
    where regex is `separator_class` (a single character class) alone or,
    with `runs`, repeated.  A null input gives null.

    No regular expression is spent on the trailing separators:

    * with `trim_chars` (the characters of the class), they are removed
      with ``rtrim`` before splitting;
    * otherwise (`runs` required) the line is split as it is; a trailing
      separator run then leaves exactly one trailing empty piece, which is
      dropped when the last character is a separator, and a line of
      separators only, which splits into two empty pieces, gives none.
    """
    text = _col(text)
    pattern = separator_class + ("+" if runs else "")
    if trim_chars is not None:
        stripped = F.rtrim(text, F.lit(trim_chars))
        return (F.when(text == "", F.array(F.lit("")))
                .when(stripped == "", F.array().cast("array<string>"))
                .otherwise(F.split(stripped, pattern)))
    if not runs:
        raise ValueError("single-character separators need trim_chars")
    pieces = F.split(text, pattern)
    ends_with_separator = F.substring(text, -1, 1).rlike(separator_class)
    only_separators = (F.size(pieces) == 2) & (F.element_at(pieces, 1) == "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(ends_with_separator & only_separators, F.array().cast("array<string>"))
            .when(ends_with_separator, F.slice(pieces, 1, F.size(pieces) - 1))
            .otherwise(pieces))


def words(text: Column | str, lower: bool = True) -> Column:
    """Words of the batch word count: lower-cased, cut at runs of ASCII
    white space, empty pieces dropped."""
    text = _col(text)
    if lower:
        text = F.lower(text)
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != "")


def words_with_empty(text: Column | str) -> Column:
    """Lower-cased words cut at runs of ASCII white space with Java's rules:
    an empty line and a leading separator each give one empty word."""
    return java_split(F.lower(_col(text)), ASCII_WHITESPACE, runs=True, trim_chars=WHITESPACE_CHARS)


def socket_tokens(text: Column | str) -> Column:
    """Tokens of the streaming word count: case kept, cut at every single
    ASCII white-space character, so adjacent separators give empty tokens."""
    return java_split(_col(text), ASCII_WHITESPACE, runs=False, trim_chars=WHITESPACE_CHARS)


def word_tokens(text: Column | str) -> Column:
    """Case-sensitive tokens cut at runs of non-word characters (ASCII \\W+)."""
    return java_split(_col(text), NON_WORD, runs=True)
