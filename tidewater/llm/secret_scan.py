"""Secret scan with a trigram index.

Each rule is a regular expression.  Its parse tree gives a Boolean query of
three-letter strings that any match must contain.  The texts of a batch
form an index segment: one pass over their bytes gives a posting list for
each trigram that the rules ask for.  Combining the postings leaves the candidate texts, and only those run the
expression.  A rule without a mandatory trigram scans every text.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_hash import text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table


class SecretRule(NamedTuple):
    """`group` (0: the match) must have `min_length` characters or more."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               any_case=True, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key from its first to its last line, whatever stands between, such as the headers of an encrypted key or
# line ends written as \n.  Of one without a last line, what looks like headers and key.
KEY_NAME = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
PRIVATE_KEY = (rf"-----BEGIN {KEY_NAME}(?:(?:(?!-----BEGIN)[\s\S]){{0,20000}}?-----END {KEY_NAME}"
               r"|(?:\s|\\[nr]|[A-Z][A-Za-z-]+: [^\n\\]*|[A-Za-z0-9+/=]{16,})*)")
# Published formats of well-known credentials.
FORMAT_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("package_host", r"npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("mail_service", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
RULES = BASE_RULES + FORMAT_RULES

# A trigram, ("and", queries) or ("or", queries); ("and", ()) holds for any text.
Query = str | tuple[str, tuple]
ANYTHING: Query = ("and", ())


def _all_of(queries: list[Query]) -> Query:
    parts = tuple(dict.fromkeys(q for q in queries if q != ANYTHING))
    return parts[0] if len(parts) == 1 else ("and", parts)


def _one_of(queries: list[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    return ANYTHING if ANYTHING in parts else parts[0] if len(parts) == 1 else ("or", parts)


def _contains(strings: set[str]) -> Query:
    """The text holds one of `strings`.  Trigrams beyond ASCII aren't indexed."""
    return _one_of([_all_of([t.lower() for t in (s[k:k + 3] for k in range(len(s) - 2)) if t.isascii()]) for s in sorted(strings)])


def _query(tree) -> tuple[set[str] | None, Query]:
    """What a parsed expression matches, if that is a small set of strings
    (else None), and the query that any match fulfils."""
    run, needs, whole = {""}, [], True
    for kind, value in tree:
        exact, query = None, ANYTHING
        if kind is op.LITERAL:
            exact = {chr(value)}
        elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
            exact = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            exact, query = _query(value[3])
        elif kind is op.BRANCH:
            branches = [_query(branch) for branch in value[1]]
            query = _one_of([q if e is None else _contains(e) for e, q in branches])
            if all(e is not None for e, _ in branches):
                exact = set().union(*(e for e, _ in branches))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, inner = value
            once, inside = _query(inner)
            if once is not None and high == 1:
                exact = once | {""} if low == 0 else once
            elif low > 0:
                query = inside if once is None else _contains(once)
        if exact is not None and len(exact) * len(run) <= 64:
            run = {a + b for a in run for b in exact}
        else:
            needs += [_contains(run), query if exact is None else _contains(exact)]
            run, whole = {""}, False
    return (run, ANYTHING) if whole else (None, _all_of([*needs, _contains(run)]))


def trigram_query(pattern: str) -> Query:
    """The Boolean query of lower-case trigrams that every text with a match
    of `pattern` fulfils."""
    strings, query = _query(parser.parse(pattern))
    return query if strings is None else _contains(strings)


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class _Segment:
    """The inverted index of one batch: the texts that hold each wanted trigram."""

    def __init__(self, texts: pa.Array, trigrams: list[str]):
        self.size = len(texts)
        bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        begin = int(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset])
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begin:begin + bounds[-1]]
        code = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
        code = code[:-2] << 16 | code[1:-1] << 8 | code[2:]
        wanted = np.zeros(1 << 24, np.uint16)
        for number, trigram in enumerate(trigrams, 1):
            wanted[int.from_bytes(trigram.encode("ascii"))] = number
        numbers = wanted[code]
        at = np.flatnonzero(numbers)
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + 3 <= bounds[text + 1]
        pairs = np.unique(numbers[at[inside]].astype(np.int64) * self.size + text[inside])
        ends = np.searchsorted(pairs, self.size * np.arange(1, len(trigrams) + 2))
        self.postings = {t: pairs[a:b] % self.size for t, a, b in zip(trigrams, ends[:-1], ends[1:], strict=True)}

    def select(self, query: Query) -> np.ndarray:
        """Which texts fulfil `query`."""
        if isinstance(query, str):
            found = np.zeros(self.size, bool)
            found[self.postings[query]] = True
            return found
        how, parts = query
        found = np.full(self.size, how == "and")
        for part in parts:
            found = found & self.select(part) if how == "and" else found | self.select(part)
        return found


SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(texts: pa.Array, rules: tuple[SecretRule, ...]) -> pa.Array:
    # re.ASCII keeps look-alikes such as the Kelvin sign out of case folding.
    compiled = [(r, trigram_query(r.pattern), re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)))
                for r in rules]
    trigrams = sorted(set().union(*(_trigrams(query) for _, query, _ in compiled)))
    spans: list[list[tuple]] = []
    for _, part in text_slices(texts, 1 << 24):
        segment = _Segment(part, trigrams)
        found: dict[int, list[tuple]] = {}
        for rank, (rule, query, expression) in enumerate(compiled):
            for row in np.flatnonzero(segment.select(query)).tolist():
                for m in expression.finditer(part[row].as_py()):
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                        found.setdefault(row, []).append((m.start(), rank, m.end()))
        spans += [[{"kind": rules[rank].kind, "start": a, "end": b} for a, rank, b in sorted(found.get(row, ()))]
                  for row in range(len(part))]
    return pa.array(spans, pa.list_(_SPAN))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: every match as (kind, start, end), in code points,
    end exclusive, by start and then by the order of `rules`.

    docs: any columns, among them ``text``.  Matches of one rule are leftmost
    and don't overlap; matches of different rules may.  A null or empty text
    has an empty list; an input column named secrets is replaced.
    """
    ship_package(docs.sparkSession)
    scan = F.arrow_udf(lambda texts: _scan(texts, rules), SPANS)
    return docs.withColumn("secrets", scan(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace what ``secrets`` names in ``text`` by `mark`; overlapping
    spans become one.  Drops ``secrets``."""
    merged = F.aggregate("secrets", F.expr("named_struct('at', 0, 'out', '')"), lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(
            done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        ).otherwise(done["out"]).alias("out")),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, merged).otherwise(F.col("text"))).drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base rule, a digest of the base
    matches and the list of all matches."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
